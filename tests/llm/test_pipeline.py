"""The stages of the corpus pipeline and the jobs that shape its results, on small tables built here. All texts are made up."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from storepulse.llm import jobs
from storepulse.session import shared_dir

# Three further columns have names that the stages use themselves.
SHAPE = "doc_id long, text string, lang string, source string, n_chars long, score string, lang_pred string, n_dropped_lines string"
STEMS = {"aa": ("the", "of", "ing", "tion", "ra", "lo"), "bb": ("ung", "der", "sch", "ei", "ko", "mu")}


def words(rng: random.Random, lang: str, n: int) -> str:
    return " ".join("".join(rng.choices(STEMS[lang], k=rng.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark):
    rng = random.Random(9)
    texts = [(words(rng, lang, 60), lang) for lang in ["aa", "bb"] * 40]
    item, footer = words(rng, "aa", 30), "All rights are reserved by page {} of the paper"
    near = texts[0][0].split()
    near[30] = "changed"
    texts[2:5] = [(f"{text}\n{footer.format(i)}", lang) for i, (text, lang) in enumerate(texts[2:5])]
    texts[10:14] = [(f"{text}\n{footer.format(i)}", lang) for i, (text, lang) in enumerate(texts[10:14], 5)]
    texts += [(" ".join(near), "aa"), texts[1], (f"{words(rng, 'aa', 30)} {item} {words(rng, 'aa', 9)}", "aa"), (None, None), ("", "aa"), ("12 + 34 = 46", None)]
    rows = [(i, text, lang, "s", len(text or ""), "own", "own", "own") for i, (text, lang) in enumerate(texts)]
    path = shared_dir(spark, "pipeline_test")
    spark.createDataFrame(rows, SHAPE).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_drops_its_own_documents_and_keeps_the_rest(spark, folder):
    docs = jobs.table(spark, folder, "documents")
    columns, before, gone = docs.columns, {r.doc_id: r.text for r in docs.collect()}, {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        kept = stage(spark, docs, folder)
        found = {r.doc_id: r.text for r in kept.collect()}
        assert kept.columns == columns and kept.where("score != 'own' OR lang_pred != 'own' OR n_dropped_lines != 'own'").isEmpty()
        gone[name] = sorted(before.keys() - found.keys())
        if name == "line_dedup":
            assert {i for i, text in found.items() if text != before[i]} == {3, 4, *range(10, 14)}
    assert gone == {"language": [83, 84, 85], "line_dedup": [], "near_copies": [80, 81], "decontamination": [82]}


def test_the_whole_pipeline_adds_tokens_to_what_all_stages_keep(spark, folder):
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert sorted(found) == list(range(80))
    assert all(len(r.token_ids) == 4 * r.n_tokens > 0 for r in found.values())


@pytest.mark.parametrize("job,columns", [
    (jobs.predict_languages, ["doc_id", "held_out", "lang_pred", "score"]),
    (jobs.remove_repeated_strings, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]),
    (jobs.link_similar_documents, ["doc_id", "n_shingles", "component_id"]),
    (jobs.encode_documents, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]),
    (jobs.shard_corpus, ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"]),
    (jobs.score_documents, ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]),
    (jobs.find_secrets, ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"]),
    (jobs.align_tokenizers, ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]),
    (jobs.find_licenses, ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]),
])
def test_jobs_return_one_row_for_each_document(spark, folder, job, columns):
    found = job(spark, folder)
    assert set(columns) <= set(found.columns)
    assert sorted(r.doc_id for r in found.select("doc_id").collect()) == list(range(86))
