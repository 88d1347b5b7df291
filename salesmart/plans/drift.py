"""Load order files whose columns change over time.

Bronze takes every column that any file has, matched by name, and silver carries the new ones
through. Both tables are replaced with their schema, so no job has to be told of a column.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame

from salesmart.plans.feeds import LINEAGE, FeedSpec, source_path_from_file
from salesmart.plans.silver import silver, silver_columns
from salesmart.session import use_utc
from salesmart.sources.lake import Lake
from salesmart.sources.readers import read_csv_by_name


def load_drifting(lake: Lake, raw_root: str, spec: FeedSpec, at: dt.datetime | None = None) -> DataFrame:
    """Replace the bronze and silver tables of one CSV feed; return silver, new columns last."""
    spark = use_utc(lake.spark)
    types = {field.name: field.dataType for field in spec.schema}
    landed = lake.write(read_csv_by_name(spark, raw_root, spec.folder, types, at, spec.multiline), "bronze", spec.name)
    new = [c for c in landed.columns if c not in types and not c.startswith("_")]
    wider = replace(spec, columns=(*spec.columns, *((c, "string") for c in new)))
    rows = landed.withColumn(LINEAGE, source_path_from_file("_source_file", raw_root))
    return lake.write(silver(rows, wider).select(*silver_columns(spec), *new), "silver", spec.name)
