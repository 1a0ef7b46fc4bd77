"""Relational sink: keep one row per sensor with its last arrived temperature.

Each (micro-)batch is reduced to one row per id (the last arrived finite
reading), written to a staging table with Spark's JDBC writer in parallel,
and merged into the target with one set-based statement executed by the
database.  Because the merged value is a function of the batch alone,
replaying a batch leaves the table unchanged, and the id key never gets two
rows.  Statement dialects differ, so the merge statement is a parameter;
``MERGE_SQL`` is the standard form and ``MYSQL_UPSERT_SQL`` MySQL's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

# Standard SQL merge of a staging table into the target, by id.
MERGE_SQL = ("MERGE INTO {target} t USING {staging} s ON t.id = s.id "
             "WHEN MATCHED THEN UPDATE SET temp = s.temp "
             "WHEN NOT MATCHED THEN INSERT (id, temp) VALUES (s.id, s.temp)")
# MySQL form of the same upsert.
MYSQL_UPSERT_SQL = ("INSERT INTO {target} (id, temp) SELECT id, temp FROM {staging} "
                    "ON DUPLICATE KEY UPDATE temp = VALUES(temp)")


def write_staging(updates: DataFrame, url: str, staging: str, properties: dict[str, str]) -> None:
    """Overwrite the staging table with this batch's (id, temp) rows."""
    (updates.select("id", "temp").write.mode("overwrite")
     .option("createTableColumnTypes", "id VARCHAR(64), temp DOUBLE")
     .jdbc(url, staging, properties=properties))


def merge_staging(spark_jvm_gateway, url: str, target: str, staging: str,
                  properties: dict[str, str], statement: str = MERGE_SQL) -> None:
    """Run the merge statement once on the database through JDBC (driver side:
    one statement, no data passes through the driver)."""
    jvm = spark_jvm_gateway
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        stmt = conn.createStatement()
        stmt.executeUpdate(statement.format(target=target, staging=staging))
        stmt.close()
    finally:
        conn.close()


def upsert_batch(updates: DataFrame, url: str, target: str, staging: str,
                 properties: dict[str, str], statement: str = MERGE_SQL) -> None:
    """Stage then merge one batch of (id, temp) rows."""
    write_staging(updates, url, staging, properties)
    merge_staging(updates.sparkSession.sparkContext._jvm, url, target, staging,
                  properties, statement)
