"""Stored tables are written by code that Java compiles."""

from __future__ import annotations

from marginlens.plans import store
from marginlens.session import COMPILED_BYTES

LIMIT = "spark.sql.codegen.hugeMethodLimit"


def test_tables_are_written_by_compiled_code(spark, monkeypatch, tmp_path):
    before, seen = spark.conf.get(LIMIT), []
    writer = type(spark.range(1).write)
    write = writer.parquet
    monkeypatch.setattr(writer, "parquet", lambda self, *a, **b: (seen.append(spark.conf.get(LIMIT)), write(self, *a, **b))[1])
    assert store.save_table(spark.range(3), "numbers", str(tmp_path)).count() == 3
    assert seen == [str(COMPILED_BYTES)]
    assert spark.conf.get(LIMIT) == before
