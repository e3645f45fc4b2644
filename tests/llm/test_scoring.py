"""Language-model scores: exact counts, a proper distribution, and better than counts on held-out texts."""

import math
import os
import re
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from recoflow.llm import attention
from recoflow.llm.common import read_raw
from recoflow.llm.queries import language_model_scores
from recoflow.llm.scoring import END, learn, score_documents, subwords
from tests.llm.samples import odd_rows, table

FOLDER = os.environ["TOKENIZER_DIR"]
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(UPPER)), "\n"]


def test_counts_equal_brute_force(spark, odd_dir):
    docs = [(r.doc_id, r.text) for r in read_raw(spark, odd_dir, "documents").collect()]
    counts = Counter(t for i, x in docs if zlib.crc32(str(i).encode()) % 7 != 2 for t in tokens(x))
    total, norm = sum(counts.values()), math.log10(sum(counts.values()) + len(counts) + 1)
    found = {r.doc_id: r for r in language_model_scores(spark, odd_dir).collect()}
    assert len(found) == len(docs)
    for i, text in docs:
        own = tokens(text)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(own), sum(t in counts for t in own), total)
        assert math.isclose(found[i].base_score, sum(math.log10(counts[t] + 1) - norm for t in own), rel_tol=1e-9)


def test_rare_words_are_looked_up_elsewhere(spark, small_dir):
    docs = read_raw(spark, small_dir, "documents")
    model, words = learn(docs, FOLDER, most_blocks=50)
    all_near, few_near = ({r.doc_id: (r.n_known, round(r.base_score, 6)) for r in score_documents(
        docs, model, words, FOLDER, most_frequent=n).collect()} for n in (1 << 18, 20))
    assert all_near == few_near


def test_learns_from_every_text_however_few_blocks_it_begins_with(spark, small_dir):
    docs = read_raw(spark, small_dir, "documents")
    texts = [[END, *subwords((r.text or "").encode(), FOLDER).tolist(), END] for r in docs.collect()]
    counts = np.bincount([i for t in texts for i in t[1:]], minlength=END + 1)
    class_of, _ = attention.make_classes(counts)
    pairs = np.zeros((attention.CLASSES, attention.CLASSES))
    for (a, b), n in Counter(p for t in texts for p in zip(t, t[1:])).items():
        pairs[class_of[a], class_of[b]] += n
    begun, model = (learn(docs, FOLDER, most_blocks=1, rounds=n)[0] for n in (0, 2))
    assert np.allclose(model.weights["pair_class"], attention.start(counts, pairs).weights["pair_class"], atol=1e-5)
    ids = [np.array(t[1:-1], dtype=np.int64) for t in texts]
    assert attention.score_texts(model, ids, END).sum() > attention.score_texts(begun, ids, END).sum()


def test_probabilities_add_up_and_match_a_token_by_token_pass():
    draw = np.random.default_rng(1)
    counts = draw.integers(0, 50, 3000)
    ids = draw.integers(0, 3000, 200)
    inputs, targets = attention.blocks(ids, 0)
    model = attention.train(counts, np.concatenate([inputs[:-1], inputs[1:]], axis=1), targets[1:], steps=20)
    seen = attention.seen_blocks(model, inputs)[:1]
    z = attention.attend(model.weights, seen)[0][0, :1]
    each = attention.predict(model.weights, np.repeat(z, attention.CLASSES, axis=0),
                             np.repeat(seen[0, attention.BLOCK], attention.CLASSES), np.arange(attention.CLASSES))
    assert math.isclose(np.exp(each.astype(float)).sum(), 1, rel_tol=1e-4)
    assert np.allclose(np.bincount(model.class_of, np.exp(model.within), attention.CLASSES)[:900], 1)
    whole = attention.score_texts(model, [ids], 0)[0]
    steps = attention.score_blocks(model, attention.seen_blocks(model, inputs), targets[1:])
    assert math.isclose(whole, steps.sum(), rel_tol=1e-6) and (steps != 0).sum() == len(ids) + 1
    changed = inputs.copy()
    changed[-1, -1] = 5  # later tokens don't matter
    assert np.allclose(attention.score_blocks(model, attention.seen_blocks(model, changed), targets[1:])[:-1], steps[:-1])


def test_beats_word_counts_on_held_out_texts(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")  # small tables hold too little to learn from
    base, score = language_model_scores(spark, folder).where("held_out").agg(
        F.sum("base_score"), F.sum("score")).first()
    assert score > base


def test_odd_rows(spark):
    docs = table(spark, odd_rows())
    for known in (docs, docs.limit(0)):
        model, words = learn(known, FOLDER, most_blocks=50)
        found = score_documents(docs, model, words, FOLDER).collect()
        assert len(found) == len(odd_rows()) and all(r.score < 0 for r in found)
        assert score_documents(docs.limit(0), model, words, FOLDER).collect() == []
