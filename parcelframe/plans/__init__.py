"""Property jobs composed from the operators.

Every job takes ``(spark, source_dir)``, where ``source_dir`` holds the nine
source tables as ``<name>.parquet``, and returns a DataFrame.  Jobs that must
persist a table write it below the session's work folder (see
``parcelframe.session.work_dir``).
"""
