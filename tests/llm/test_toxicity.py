"""Obfuscated insults are decoded and detected, and clean text is left unchanged."""

import itertools

import numpy as np
import pytest

from talentlens.llm import deobfuscation, queries, toxicity
from talentlens.operators.sizing import create_local_dataframe
from tests.llm import samples
from tests.support import assert_same_rows, read_records, rows

# Synthetic cases: deliberately obfuscated versions of insults in the sample's toxic documents.
OBFUSCATION_CASES = {
    "the 1d10t and the M0R0N": "the idiot and the moron",
    "the $tup!d, l053r!": "the stupid, loser!",
    "the i d i o t is a m o r o n.": "the idiot is a moron.",
    "s.t.u.p.i.d and p-a-t-h-e-t-i-c": "stupid and pathetic",
    "stuuuuupid loserrrrr": "stupid loser",
    "w 0 r t h l 3 s s and id*ot": "worthless and idiot",
    "idi​ot, m000r0n": "idiot, moron",
}


@pytest.fixture(scope="module")
def model(spark, large_sample_dir):
    return queries.train_toxicity(spark, large_sample_dir)


def test_deobfuscates_insults_and_preserves_clean_text(spark, model):
    clean_texts = [
        "the 2024 10.0.0.1 (and) of!",
        "",
        " \n",
        "中文 😀 é",
        "that is, in the end",
    ]
    docs = samples.documents(spark, enumerate([*OBFUSCATION_CASES, *clean_texts]))
    deobfuscated = dict(
        rows(docs, "text", toxicity.deobfuscated_text(model.characters))
    )
    assert deobfuscated == OBFUSCATION_CASES | {text: text for text in clean_texts}


def test_viterbi_finds_minimum_cost_path():
    rng = np.random.default_rng(3)
    ngram_costs = rng.uniform(0, 5, 40**4).astype(np.float32)
    alphabet = [-1, ord(" "), ord("a"), ord("b"), ord("c")]
    offsets = np.array([0, 1, 7, 9, 16])
    candidates = np.array(
        [rng.choice(alphabet, 3, replace=False) for _ in range(16)], np.int32
    )
    channel_costs = rng.uniform(0, 5, candidates.shape).astype(np.float32)
    channel_costs[::3, 2] = np.inf

    def path_cost(path):
        total = sum(channel_costs[step] for step in path)
        context = 0
        for code_point in [
            *(candidates[step] for step in path if candidates[step] >= 0),
            ord(" "),
        ]:
            symbol = max(code_point - ord("a") + 1, 0)
            total += ngram_costs[context * 40 + symbol]
            context = (context * 40 + symbol) % 40**3 if symbol else 0
        return total

    expected = []
    for start, end in itertools.pairwise(offsets):
        paths = itertools.product(
            *([(n, arc) for arc in range(3)] for n in range(start, end))
        )
        expected += [candidates[step] for step in min(paths, key=path_cost)]
    assert (
        deobfuscation.viterbi(candidates, channel_costs, offsets, ngram_costs).tolist()
        == expected
    )


def test_held_out_accuracy(spark, model, large_sample_dir):
    docs, labels_df = (
        queries.read_table(spark, large_sample_dir, n) for n in ("documents", "labels")
    )
    held_out_df = docs.join(labels_df, "doc_id").filter(
        "crc32(cast(doc_id AS string)) % 3 = 1"
    )
    predicted, is_toxic = np.array(
        rows(held_out_df, toxicity.toxicity_score(model) >= 0.7, "toxic")
    ).T
    # Several of this sample's synthetic insults also occur by chance in its clean documents.
    assert (
        predicted[is_toxic == 1].mean() > 0.85
        and predicted[is_toxic == 0].mean() < 0.01
    )


def test_words_that_only_cooccur_with_insults_are_not_flagged(spark):
    insults = ["grumblor", "snarfle", "blight", "quonk"]
    boilerplate = samples.prose("copied", 60)
    boilerplate = boilerplate.translate(str.maketrans("0123456789", "abcdefghij"))
    toxic_texts = [
        f"you are a {first} and a {second}"
        for first, second in itertools.permutations(insults, 2)
    ]
    texts = [
        *toxic_texts * 2,
        *[f"{boilerplate} snarfle quonk"] * 30,
        *["you are a friend and a help"] * 300,
    ]
    labels_df = create_local_dataframe(
        spark, [(n, int(n < 54)) for n in range(354)], "doc_id long, toxic int"
    )
    model = toxicity.fit_toxicity(samples.documents(spark, enumerate(texts)), labels_df)
    unseen_texts = [
        " ".join(boilerplate.split()[:4]),
        "what a friend",
        "what a bl1ght, GRUMBL0R",
    ]
    filtered_df = toxicity.drop_toxic(
        samples.documents(spark, enumerate(unseen_texts)), model
    )
    assert sorted(rows(filtered_df, "doc_id")) == [(0,), (1,)]


def test_detects_obfuscated_insults_at_end_of_long_texts(
    spark, model, large_sample_dir
):
    clean_ids = {
        row["doc_id"]
        for row in read_records(large_sample_dir, "labels")
        if not row["toxic"]
    }
    documents = read_records(large_sample_dir, "documents")
    longest_text = max(
        (row["text"] for row in documents if row["doc_id"] in clean_ids), key=len
    )
    docs = samples.documents(
        spark,
        enumerate(f"{longest_text} {suffix}" for suffix in ["", *OBFUSCATION_CASES]),
    )
    assert rows(toxicity.drop_toxic(docs, model), "doc_id") == [(0,)]


def test_edge_cases_pass_through_unchanged(spark, odd_docs, model):
    filtered_df = toxicity.drop_toxic(odd_docs, model)
    assert_same_rows(
        rows(filtered_df, "doc_id", "text", "source"), samples.EDGE_CASE_DOCS
    )
    samples.assert_colliding_columns_preserved(filtered_df)
    repetitive_docs = samples.documents(
        spark, enumerate(["a1" * 50_000, "o " * 50_000, "e" * 100_000])
    )
    assert toxicity.drop_toxic(repetitive_docs, model).count() == 3


@pytest.mark.parametrize("labels", [[], [(1, 0), (9, None), (None, 1), (404, 1)]])
def test_scores_are_zero_without_toxic_examples(spark, odd_docs, no_docs, labels):
    labels_df = create_local_dataframe(spark, labels, "doc_id bigint, toxic int")
    untrained_model = toxicity.fit_toxicity(odd_docs if labels else no_docs, labels_df)
    assert set(rows(odd_docs, toxicity.toxicity_score(untrained_model))) == {(0.0,)}


def test_held_out_labels_do_not_leak_into_scores(spark, sample_dir, tmp_path):
    docs, labels_df = (
        queries.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    flipped_label_expr = (
        "if(crc32(cast(doc_id AS string)) % 3 = 1, 1 - toxic, toxic) AS toxic"
    )
    docs.select("doc_id", "text").write.parquet(f"{tmp_path}/documents.parquet")
    labels_df.selectExpr("doc_id", flipped_label_expr).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    scores = rows(queries.score_toxicity(spark, sample_dir))
    assert len(scores) == docs.count()
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.7)
        for *_, score, predicted in scores
    )
    assert_same_rows(rows(queries.score_toxicity(spark, str(tmp_path))), scores)
