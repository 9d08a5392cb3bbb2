"""Rule files of the line-based tools, brought into the rule tables that the jobs read."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from entitykit.sources.tables import read_rule_file, table_path

# rule table -> its columns in the tab-separated file
RULE_FILES = {"field_aliases": ["alias", "prop"], "prop_kinds": ["prop", "kind"], "prop_vocab": ["prop", "value"]}


def run_import_rules(spark: SparkSession, files: dict[str, str], root: str) -> None:
    """Writes each rule file as the table of its name below ``root``, replacing that table."""
    for table, path in files.items():
        rules = read_rule_file(spark, path, RULE_FILES[table], numbered=table == "field_aliases")
        if table == "field_aliases":
            rules = rules.select(F.col("line_no").cast("int"), "alias", "prop")
        rules.write.mode("overwrite").parquet(table_path(root, table))
