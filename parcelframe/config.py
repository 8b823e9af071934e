"""Property-specific constants used by the jobs.

Operators take these as parameters; only the jobs in ``plans`` bind them.
"""

from __future__ import annotations

# Land-use codes treated as single-family homes.
SINGLE_FAMILY_LAND_USE = (260, 261, 262, 263, 264, 265, 268, 275, 276, 279)

# Columns dropped by the single-family preparation (the seven lookup codes
# first, then keys and redundant measures).
PREPARE_DROP = (
    "buildingclasstypeid", "typeconstructiontypeid", "storytypeid",
    "propertylandusetypeid", "heatingorsystemtypeid", "architecturalstyletypeid",
    "airconditioningtypeid", "id", "unitcnt", "propertyzoningdesc",
    "finishedsquarefeet12", "calculatedbathnbr", "fullbathcnt",
)
# Further columns the model-ready preparation drops before pruning.
WRANGLE_DROP = ("propertycountylandusecode", "propertylandusedesc", "transactiondate")

# Pruning thresholds: least present share a column, then a row, must reach.
COLUMN_PRESENT_SHARE = 0.6
ROW_PRESENT_SHARE = 0.5

# Key measures whose upper tails are scored.
KEY_MEASURES = (
    "bathroomcnt", "bedroomcnt", "calculatedfinishedsquarefeet", "lotsizesquarefeet",
    "structuretaxvaluedollarcnt", "taxvaluedollarcnt", "landtaxvaluedollarcnt", "taxamount",
)
OUTLIER_K = 1.5

# Score cutoffs of the model-ready trim: rows are kept when each score is
# strictly below its cutoff.
WRANGLE_SCORE_CUTOFFS = {
    "bathroomcnt": 7,
    "bedroomcnt": 4,
    "calculatedfinishedsquarefeet": 9039,
    "lotsizesquarefeet": 3478688,
    "structuretaxvaluedollarcnt": 4358331,
    "taxvaluedollarcnt": 23905851,
    "landtaxvaluedollarcnt": 24025184,
    "taxamount": 286115,
    "taxdollar_per_lotsqft": 33,
    "taxdollar_per_strcturesqft": 2,
}

# Split: seed and cumulative shares of train and train+validate.
SPLIT_SEED = 333
SPLIT_TRAIN = 0.6
SPLIT_VALIDATE = 0.8

# Train-fitted fills.
MEDIAN_FILL_COLUMNS = (
    "taxvaluedollarcnt", "landtaxvaluedollarcnt", "taxamount", "structuretaxvaluedollarcnt",
    "calculatedfinishedsquarefeet", "lotsizesquarefeet", "buildingqualitytypeid",
)
MODE_FILL_COLUMN = "yearbuilt"

TARGET = "logerror"

# Exploratory sweep: features binned against the target and grouping columns.
PROFILE_FEATURES = (
    "bathroomcnt", "bedroomcnt", "calculatedfinishedsquarefeet", "lotsizesquarefeet",
    "roomcnt", "structuretaxvaluedollarcnt", "taxvaluedollarcnt", "landtaxvaluedollarcnt",
    "taxamount", "taxdollar_per_lotsqft", "taxdollar_per_strcturesqft",
)
PROFILE_HUES = (
    "fips", "buildingqualitytypeid", "regionidcity", "regionidcounty", "regionidzip",
    "yearbuilt", "heatingorsystemdesc", "more_than_two_bath",
)

# Clustering inputs and cluster count.
CLUSTER_FEATURES = ("buildingqualitytypeid", "calculatedfinishedsquarefeet", "more_than_two_bath")
CLUSTER_K = 4
CLUSTER_SEED = 333

# Columns scaled by the robust scaler.
SCALE_COLUMNS = (
    "bathroomcnt", "bedroomcnt", "buildingqualitytypeid", "calculatedfinishedsquarefeet",
    "taxvaluedollarcnt", "yearbuilt", "more_than_two_bath",
)

# Regression feature sets compared against the train-mean baseline;
# None means every numeric column except the key and the target.
MODEL_FEATURE_SETS = {
    "model1": None,
    "model2": ("calculatedfinishedsquarefeet", "taxvaluedollarcnt", "more_than_two_bath"),
    "model3": ("calculatedfinishedsquarefeet", "taxvaluedollarcnt"),
    "model4": ("taxdollar_per_strcturesqft", "more_than_two_bath"),
}
CHOSEN_MODEL = "model4"

SIZE_CUT = 3000
