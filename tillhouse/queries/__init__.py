"""Built-in jobs over a folder of input tables. Each takes `(spark, folder)` and returns a DataFrame.

The folder contains `<name>.parquet` for each table in `tillhouse.schemas.TABLE_SCHEMAS`. Jobs that write tables
use a new scratch directory. Each module's companion `<module>_sql.py` defines the equivalent DuckDB SQL queries.
"""
