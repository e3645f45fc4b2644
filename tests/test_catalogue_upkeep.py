"""Alias suggestions, unseen popular items and keyed text lines, each against brute force."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from recoflow.operators.popular import popular_unseen
from recoflow.operators.spelling import best_within_one_edit
from recoflow.plans import movies, music, weather
from recoflow.sources.text_formats import read_keyed_lines


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return len(b) - len(a) < 2 and a[same + (len(a) == len(b)):] == b[same + 1:]


def test_one_edit_equals_comparing_all_names(spark):
    draw = random.Random(2)
    names = {"".join(draw.choices("abé\U0001f3b5", k=draw.randint(0, 6))) for _ in range(400)}
    for name in sorted(names)[:100]:  # inserted, deleted and replaced characters
        at = draw.randint(0, len(name))
        names |= {name[:at] + "x" + name[at:], name[:at] + name[at + 1:], name[:at] + "y" + name[at + 1:]}
    values = {n: i for i, n in enumerate(sorted(names))}
    found = best_within_one_edit(spark.createDataFrame(list(values.items()), "name string, best bigint")).collect()
    assert {r["name"]: r["best"] for r in found} == {n: max(v for m, v in values.items() if near(m, n)) for n in names}
    assert len(found) == len(names)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_alias_suggestions_equal_brute_force(spark, folder, request):
    data = request.getfixturevalue(folder)
    aliases = {r["alias_id"] for r in music.load_aliases(spark, data).collect()}
    plays = {r["artist_id"]: r["plays"] for r in music.item_play_totals(spark, data).collect()}
    smallest = {}
    for r in music.load_artists_drop_bad(spark, data).collect():
        smallest[r["artist_id"]] = min(r["name"].encode(), smallest.get(r["artist_id"], r["name"].encode()))
    names = {i: " ".join(n.decode().lower().replace('"', "").split()) for i, n in smallest.items() if i not in aliases}
    names = {i: n for i, n in names.items() if n}
    by_length = defaultdict(list)
    for i, n in names.items():
        by_length[len(n)].append(i)
    rank = lambda i: (plays.get(i, 0), -i)
    want = set()
    for i, n in names.items():
        better = [j for k in (-1, 0, 1) for j in by_length[len(n) + k] if rank(j) > rank(i) and near(n, names[j])]
        if better:
            best = max(better, key=rank)
            want.add((i, n, best, names[best], int(n != names[best])))
    assert {tuple(r) for r in music.suggest_artist_aliases(spark, data).collect()} == want


def test_popular_unseen_equals_brute_force(spark):
    draw = random.Random(3)
    items = [(i, draw.randrange(5)) for i in range(40)]
    seen = [(u, draw.randrange(45)) for u in range(20) for _ in range(u * 2)] + [(99, i) for i, _ in items]
    order = [i for i, _ in sorted(items, key=lambda r: (-r[1], r[0]))]
    seen += [(50, i) for i in order[:12]]  # has seen the whole top list
    users = [*range(25), 50, 99, 50]
    found = popular_unseen(spark.createDataFrame([(u,) for u in users], "u bigint"), spark.createDataFrame(seen, "u bigint, i bigint"),
                           spark.createDataFrame(items, "i bigint, n bigint"), [F.col("n").desc(), F.col("i")], 6, "u", "i")
    want = {(u, k, i) for u in users for k, i in enumerate([i for i in order if (u, i) not in set(seen)][:6], 1)}
    rows = [(r["u"], r["rank"], r["i"]) for r in found.collect()]
    assert set(rows) == want and len(rows) == len(want)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_cold_start_lists_equal_brute_force(spark, folder, request):
    data = request.getfixturevalue(folder)
    known = {r["user_id"] for r in movies.explicit_training(spark, data).collect()}
    answers = movies.read_table(spark, data, "movie_answers").collect()
    users = ({r["user_id"] for r in answers} | {r["user_id"] for r in movies.read_ratings(spark, data).collect()}) - known
    latest, ratings = {}, movies._ratings(spark, data).collect()
    for r in answers:
        if r["answer"] is not None:
            pair = r["user_id"], r["movie_id"]
            latest[pair] = max(latest.get(pair, (r["answered_at"], r["answer"])), (r["answered_at"], r["answer"]))
    seen = {p for p, (_, a) in latest.items() if 1 <= a <= 5} | {(r["user_id"], r["movie_id"]) for r in ratings}
    counts = Counter(r["movie_id"] for r in ratings)
    titles = {r["movie_id"]: r["title"] for r in movies.load_movies(spark, data).collect()}
    order = sorted(titles, key=lambda m: (-counts[m], m))
    want = set()
    for u in users:
        unseen = [m for m in order if (u, m) not in seen][:20]
        want |= {(u, k, m, titles[m], counts[m]) for k, m in enumerate(unseen, 1)}
    found = movies.cold_start_recommendations(spark, data).collect()
    assert {tuple(r) for r in found} == want and len(found) == len(want)


def test_line_keys_do_not_depend_on_partitions(spark, scratch):
    lines = [f"{i % 7}é" * (i % 50) for i in range(5000)]
    spark.createDataFrame([(v,) for v in lines], "value string").repartition(3).write.text(f"{scratch}/lines")
    whole = {r["line_key"]: r["line"] for r in read_keyed_lines(spark, f"{scratch}/lines").collect()}
    assert len(whole) == len(lines) and Counter(whole.values()) == Counter(lines)
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "4000")
    try:
        rows = read_keyed_lines(spark, f"{scratch}/lines")
        assert rows.select(F.spark_partition_id()).distinct().count() > 1
        assert {r["line_key"]: r["line"] for r in rows.collect()} == whole
    finally:
        spark.conf.set(setting, before)


def test_text_examples_keep_all_rows_and_fail_on_bad_lines(spark, small_dir, scratch):
    days = weather.labelled_days(spark, small_dir)
    columns = ["outlook", "temperature", "humidity", "wind", "label"]
    found = weather.load_text_examples(spark, small_dir).collect()
    assert Counter(tuple(r[c] for c in columns) for r in found) == Counter(map(tuple, days.select(*columns).collect()))
    assert len({r["day_id"] for r in found}) == len(found)
    share = sum(r["part"] == "a" for r in found) / len(found)
    assert abs(share - 0.4) <= 4 * (0.24 / len(found)) ** 0.5
    for n, bad in enumerate(("1,2,1,1", "1,2,1,1,0,1", "1,2,x,1,0", "1,2,,1,0", "")):
        spark.createDataFrame([("1.0,2.0,1.0,1.0,0.0",), (bad,)], "value string").write.text(f"{scratch}/bad{n}")
        with pytest.raises(PySparkException):
            weather.read_keyed_examples(spark, f"{scratch}/bad{n}").collect()


def test_ranking_quality_counts_held_out_plays(spark, small_dir):
    rows = {r["ranking"]: r for r in music.implicit_ranking_quality(spark, small_dir).collect()}
    pairs = music.resolve_aliases(spark, small_dir).where("plays > 0").withColumn(
        "h", music.uniform_hash(11, F.col("user_id"), F.col("artist_id")) < 0.1).collect()
    train = defaultdict(set)
    totals = Counter()
    for r in pairs:
        if not r["h"]:
            train[r["user_id"]].add(r["artist_id"])
            totals[r["artist_id"]] += r["plays"]
    test = [(r["user_id"], r["artist_id"]) for r in pairs if r["h"] and r["user_id"] in train and r["artist_id"] in totals]
    order = sorted(totals, key=lambda a: (-totals[a], a))
    lists = {u: [a for a in order if a not in train[u]][:10] for u, _ in test}
    assert rows["popular"]["hits"] == sum(a in lists[u] for u, a in test)
    for r in rows.values():
        assert (r["users"], r["test_pairs"]) == (len(lists), len(test)) and r["recall"] == r["hits"] / len(test)
    assert set(rows) == {"model", "popular"}
