"""The comma-separated export gives the same typed table as the stored one."""

from __future__ import annotations

from conftest import as_multiset
from crashlens.plans import quality
from crashlens.schema import ACCIDENT_COLUMNS


def test_csv_files_import_as_the_stored_export(spark, small_dir, tmp_path):
    raw = quality.raw_accidents(spark, small_dir)
    # A made-up row with everything that needs quoting.
    odd = dict.fromkeys(ACCIDENT_COLUMNS) | {"id": "T-1", "description": ' a "b", c\\\nnext line ', "city": "Zürich "}
    raw = raw.unionByName(spark.createDataFrame([odd], raw.schema))
    folder = str(tmp_path / "export")
    (raw.repartition(3).write.csv(folder, header=True, escape='"', emptyValue="",
                                  ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False))
    raw.write.parquet(str(tmp_path / "accidents.parquet"))
    imported = quality.import_accident_csv(spark, folder)
    assert as_multiset(imported.collect()) == as_multiset(quality.load_accidents(spark, str(tmp_path)).collect())
