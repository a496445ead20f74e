import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from paddock.llm import hash_arrays, parcels, words
from paddock.llm.hash_arrays import ShardedHashTable, write_hash_table
from paddock.llm.language_model import (
    language_model_report,
    load_model,
    score_texts,
    train_model,
)
from tests.llm.made_up import (
    TextGenerator,
    collect_by_doc_id,
    create_documents_df,
    split_on_whitespace,
    write_tables,
)

START, END = object(), object()


def tokenize(text):
    return [*(word.encode().lower() for word in split_on_whitespace(text)), END]


class ReferenceModel:
    def __init__(self, texts, order):
        self.order = order
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.ngrams(text))
        }
        for length in range(order - 1, 0, -1):
            self.counts[length] = Counter(
                ngram[1:] for ngram in self.counts[length + 1]
            )
        self.discounts = {}
        self.followers = defaultdict(list)
        for length, counts in self.counts.items():
            n, estimates = Counter(counts.values()), [0]
            if n[1] and n[2] and n[3] and n[4]:
                y = n[1] / (n[1] + 2 * n[2])
                estimates = [
                    1 - 2 * y * n[2] / n[1],
                    2 - 3 * y * n[3] / n[2],
                    3 - 4 * y * n[4] / n[3],
                ]
            self.discounts[length] = [
                0,
                *(estimates if min(estimates) > 0 else (0.5, 1, 1.5)),
            ]
            for ngram, count in counts.items():
                self.followers[ngram[:-1]].append(count)

    def ngrams(self, text):
        tokens = [START] * (self.order - 1) + tokenize(text)
        return zip(*(tokens[offset:] for offset in range(self.order)))

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.counts[1]) + 1)
        backoff_prob = self.probability(ngram[1:])
        follower_counts = self.followers[ngram[:-1]]
        count = self.counts[len(ngram)][ngram]
        discounts = self.discounts[len(ngram)]
        discount_mass = sum(
            discounts[min(follower_count, 3)] for follower_count in follower_counts
        )
        return (
            (count - discounts[min(count, 3)] + discount_mass * backoff_prob)
            / sum(follower_counts)
            if follower_counts
            else backoff_prob
        )

    def score(self, text):
        return sum(math.log10(self.probability(ngram)) for ngram in self.ngrams(text))


def generate_zipf_documents(seed):
    generator = TextGenerator(seed)

    def sample_word():
        return generator.choice("wWéÉ") + str(int(generator.paretovariate(0.7)))

    return generator.numbered(
        " ".join(sample_word() for _ in range(generator.randrange(150)))
        for _ in range(70)
    )


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceModel([text for _, text in generate_zipf_documents(1)], 3)
    assert model.discounts[3][1] != 0.5
    for context in [(START, START), (b"w1", b"w1"), (b"unseen", b"w2")]:
        ngrams = [context + token for token in [*model.counts[1], (b"unseen",)]]
        assert sum(map(model.probability, ngrams)) == pytest.approx(1)


def test_report_matches_reference_model(spark, tmp_path):
    documents = generate_zipf_documents(1)
    train_docs = {
        doc_id: text
        for doc_id, text in documents
        if zlib.crc32(str(doc_id).encode()) % 7 != 2
    }
    model = ReferenceModel(train_docs.values(), 3)
    counts = Counter(token for text in train_docs.values() for token in tokenize(text))
    rows_by_id = collect_by_doc_id(
        language_model_report(spark, write_tables(tmp_path, documents))
    )
    for doc_id, text in documents:
        token_counts = [counts[token] for token in tokenize(text)]
        assert rows_by_id[doc_id] == {
            "doc_id": doc_id,
            "held_out": doc_id not in train_docs,
            "n_tokens": len(token_counts),
            "n_known": sum(map(bool, token_counts)),
            "train_tokens": counts.total(),
            "base_score": pytest.approx(
                sum(
                    math.log10((c + 1) / (counts.total() + len(counts) + 1))
                    for c in token_counts
                )
            ),
            "score": pytest.approx(model.score(text), rel=1e-8),
            "perplexity": pytest.approx(10 ** (-model.score(text) / len(token_counts))),
        }


@pytest.mark.parametrize("order", [1, 4])
def test_other_ngram_orders_match_reference_with_many_shards_and_low_fan_out(
    spark, monkeypatch, order
):
    monkeypatch.setattr(hash_arrays, "KEYS_PER_SHARD", 500)
    monkeypatch.setattr(parcels, "FAN_OUT", 3)
    monkeypatch.setattr(parcels, "CHUNK_RECORDS", 100)
    monkeypatch.setattr(words, "SLICE_BYTES", 2000)
    train_docs = generate_zipf_documents(2)
    test_docs = generate_zipf_documents(3)
    reference_model = ReferenceModel([text for _, text in train_docs], order)
    rows_by_id = collect_by_doc_id(
        score_texts(
            create_documents_df(spark, test_docs),
            train_model(create_documents_df(spark, train_docs), order),
        )
    )
    assert [rows_by_id[doc_id]["score"] for doc_id, _ in test_docs] == pytest.approx(
        [reference_model.score(t) for _, t in test_docs]
    )


def test_model_loaded_from_remote_storage_prefers_correct_word_order(spark, tmp_path):
    spark.sparkContext._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.models.link./all", tmp_path.as_uri()
    )
    generator = TextGenerator(4)
    phrases = [generator.prose(6, vocabulary=80) for _ in range(30)]
    *train_texts, fluent_text = (
        " ".join(generator.choices(phrases, k=20)) for _ in range(21)
    )
    train_model(
        create_documents_df(spark, list(enumerate(train_texts))),
        2,
        "viewfs://models/all/phrases",
    )
    test_df = create_documents_df(
        spark, [(1, fluent_text), (2, " ".join(reversed(fluent_text.split())))]
    )
    rows_by_id = collect_by_doc_id(
        score_texts(test_df, load_model(spark, "viewfs://models/all/phrases"))
    )
    assert 10 * rows_by_id[1]["perplexity"] < rows_by_id[2]["perplexity"]


def test_large_shard_lookup_finds_only_stored_keys(spark, tmp_path):
    table = ShardedHashTable((tmp_path / "with space").as_uri(), shard_bits=0, width=1)
    stored_keys, missing_keys = np.random.default_rng(5).integers(
        0, 2**64, (2, 400_000), np.uint64
    )
    values = (stored_keys % 1000 + 1).astype(float)[None]
    write_hash_table(
        spark.createDataFrame(pa.table(table.pack(stored_keys, values))),
        table,
        np.asarray,
    )
    assert (table.reader()(stored_keys) == values).all() and not table.reader()(
        missing_keys
    ).any()
    assert not table.map_shard(0).remainders.flags.owndata
