"""Columns whose names clash with those that operators use themselves, and empty tables; texts made up for the tests."""

import os

import pytest

from corpus_pipeline import drop_boilerplate, keep_good
from dugout.llm.decontamination import drop_contaminated
from dugout.llm.line_templates import drop_template_lines
from dugout.llm.simhash import keep_one_of_each
from dugout.llm.token_files import read_corpus, write_token_files

SCHEMA = "doc_id long, text string, key string, text_key string, n_lines int, leaf int, `my col` string, row int"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    prose = "plain words about rivers and hills that tell a small story of number"
    rows = [(i, f"{prose} {i} {'x' * i}\nand a second line {i * i}", f"k{i}", f"t{i}", i, -i, f"c{i}", 7) for i in range(12)]
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(i, 1, 0) for i in range(0, 12, 2)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return spark.createDataFrame(rows, SCHEMA), folder


@pytest.mark.parametrize("name", ["quality", "lines", "lines with counts", "near-duplicates", "decontamination"])
def test_stages_keep_clashing_columns(spark, tables, name):
    documents, folder = tables
    benchmark = spark.createDataFrame([("a", "nothing of the kind")], "item_id string, text string")
    stage = {
        "quality": lambda d: keep_good(spark, d, folder), "lines": lambda d: drop_boilerplate(spark, d, folder), "lines with counts": drop_template_lines,
        "near-duplicates": keep_one_of_each, "decontamination": lambda d: drop_contaminated(d, benchmark),
    }[name]
    out = stage(documents)
    assert len(set(out.columns)) == len(out.columns) and set(documents.columns) <= set(out.columns)
    rows = out.collect()
    assert rows and all((r.key, r.text_key, r.leaf, r["my col"], r.row) == (f"k{r.doc_id}", f"t{r.doc_id}", -r.doc_id, f"c{r.doc_id}", 7) for r in rows)
    assert all(r.n_lines == (2 if name == "lines with counts" else r.doc_id) for r in rows)
    assert stage(documents.limit(0)).count() == 0


def test_token_files_of_an_empty_table(spark, tmp_path):
    folder = str(tmp_path / "tokens")
    empty = spark.createDataFrame([], "doc_id long, text string")
    files = write_token_files(empty, folder, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 2).checkpoint()
    assert read_corpus(spark, folder, files).count() == 0
