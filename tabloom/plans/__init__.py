"""The four workflows (clicks, churn, flowers, engine remaining life) and
their named queries.  Each query takes ``(spark, tables_dir)``, where
``tables_dir`` holds one Parquet dataset per input table, and returns a
DataFrame."""
