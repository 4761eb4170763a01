"""The divergence of vocabularies against SQL, with one cell and with many."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pytest

from clickback.llm import source_divergence

SQL = Path(source_divergence.__file__).with_name("source_divergence.sql")


@pytest.mark.parametrize("blocks", [(32, 8192), (3, 50)])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, scale, blocks, monkeypatch):
    monkeypatch.setattr(source_divergence, "SOURCE_BLOCK", blocks[0])
    monkeypatch.setattr(source_divergence, "TERM_BLOCK", blocks[1])
    path = f"{data_root}/{scale}/documents.parquet"
    found = sorted(tuple(row) for row in source_divergence.divergence_audit(spark.read.parquet(path)).collect())
    with duckdb.connect() as database:
        database.execute(f"CREATE VIEW documents AS SELECT * FROM '{path}'")
        assert found == sorted(database.execute(SQL.read_text()).fetchall())


def test_odd_rows(spark):
    schema = "text string, lang string, source string, term string"
    rows = [("Été x-y X", "fr", "a", None)] * 10 + [("été", "fr", None, None), (None, None, None, None), ("rare", "de", "a", None), ("", "de", "b", None)]
    found = source_divergence.divergence_audit(spark.createDataFrame(rows, schema)).collect()
    pairs = {(r.lang, r.source, r.item): r.value for r in found if r.part == "pair"}
    assert pairs.keys() == {("fr", "a", ""), ("fr", "", "a"), ("de", "a", "b"), ("de", "b", "a")}
    assert pairs["de", "a", "b"] == 0 < pairs["fr", "a", ""] == pairs["fr", "", "a"]
    assert not [r for r in found if r.part == "term" and r.source != "a"]
    assert source_divergence.divergence_audit(spark.createDataFrame([], schema)).count() == 0
