import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import collect_sorted, generate_words, replace_words, text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = generate_words(1000, 60)
ITEM = generate_words(1001, 25)
# "wuzzock" is a synthetic insult used only for testing.
TOXIC = [
    text(generate_words(seed, 10), ["wuzzock"], generate_words(-seed - 500, 10))
    for seed in range(30)
]
CLEAN = [text(generate_words(seed, 40)) for seed in range(30, 130)]
SPECIAL_CASE_TEXTS = {
    200: text(generate_words(200, 150)),
    201: text(generate_words(200, 150)),
    202: text(replace_words(generate_words(200, 150), {70})),
    203: text(generate_words(203, 50), PASSAGE),
    204: text(PASSAGE, generate_words(204, 50)),
    205: text(PASSAGE[:40]),
    206: text(generate_words(206, 50), replace_words(ITEM, {9})),
    207: None,
    208: "",
    209: text(generate_words(209, 200_000)),
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = dict(enumerate(TOXIC + CLEAN)) | SPECIAL_CASE_TEXTS
    tables = {
        "documents": (
            [
                (doc_id, doc_text, None, "made up", len(doc_text or ""))
                for doc_id, doc_text in texts.items()
            ],
            SCHEMA,
        ),
        "labels": (
            [(doc_id, int(doc_id < 30)) for doc_id in range(130)],
            "doc_id long, toxic int",
        ),
        "benchmark": ([(1, text(ITEM))], "item_id long, text string"),
    }
    for name, table in tables.items():
        spark.createDataFrame(*table).write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_applies_all_stages_and_retains_clean_documents(spark, data_dir, tiktoken_ids):
    expected = dict(enumerate(CLEAN, 30)) | {
        200: SPECIAL_CASE_TEXTS[200],
        203: text(generate_words(203, 50), [""]),
        204: text(generate_words(204, 50)),
    }
    expected |= {207: "", 208: "", 209: SPECIAL_CASE_TEXTS[209]}
    rows = collect_sorted(corpus_pipeline.run(spark, data_dir))
    assert [row.doc_id for row in rows] == list(expected)
    for row in rows:
        assert (row.token_ids, row.n_chars) == (
            tiktoken_ids(expected[row.doc_id]),
            len(expected[row.doc_id]),
        )
        assert row.round_trips


@pytest.mark.parametrize("copies", [0, 2])
@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, data_dir, concurrently, name, copies
):
    def check(name, copies):
        rows = [(None,) * 5, (1, "", None, None, None), (None, "no id", "aa", None, 99)]
        extra_columns = [
            "row",
            "score",
            "predicted",
            "n_words",
            "n_removed",
            "contaminated",
            "digest",
            "decoded",
            "a.b",
        ]
        docs = spark.createDataFrame(rows * copies, SCHEMA).withColumns(
            dict.fromkeys(extra_columns, F.lit("mine"))
        )
        result = dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir)
        if name == "byte_bpe":
            docs = docs.drop("text")
            result = result.drop("token_ids", "n_tokens", "round_trips")
        expected = docs.collect()[:-1] if name == "jaccard_join" else docs.collect()
        assert result.dtypes == docs.dtypes
        assert sorted(result.collect(), key=repr) == sorted(expected, key=repr)

    concurrently(check)
