"""parcelframe: property-record preparation and analysis on Spark.

The package turns raw parcel assessments, sale prediction errors and code
lookups into a model-ready table and analyses it: latest-sale extraction,
missing-data profiling and pruning, feature derivation, outlier trimming,
reproducible splits, train-fitted imputation, robust scaling, k-means,
hypothesis tests and least-squares model comparison.

Subpackages:

- ``sources``   reading and writing tables (Parquet, CSV, JDBC, versioned saves)
- ``functions`` column expressions shared by the operators
- ``operators`` schema-generic DataFrame operators (joins, profiles, quantiles, ...)
- ``plans``     the property jobs, composed from the operators
- ``streaming`` incremental maintenance of the latest-sale views
"""

__version__ = "0.1.0"
