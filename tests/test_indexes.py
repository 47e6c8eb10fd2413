"""Stored indexes against plain Python, with their input arriving in parts.  Products and searches are made up."""

import math
import random
import re
from collections import Counter, defaultdict
from datetime import datetime

import pytest
from conftest import rows

from vitrina.operators import ranking
from vitrina.plans import catalog
from vitrina.streaming import indexes

LINES = "file string, line_no long, line string"


def plain_words(text):
    return [w.lower() for w in re.findall(r"[^\W_]+", text or "")]


def plain_ranking(products, requests):
    counts = {p: Counter(plain_words(f"{name or ''} {text or ''}")) for p, (name, text) in products.items()}
    mean = sum(c.total() for c in counts.values()) / max(len(counts), 1)
    held = Counter(w for c in counts.values() for w in c)
    for query, text in requests:
        scores = []
        for product, c in counts.items():
            if shared := set(plain_words(text)) & set(c):
                weigh = lambda w: math.log(1 + (len(counts) - held[w] + 0.5) / (held[w] + 0.5)) * 2.2 * c[w]
                score = sum(weigh(w) / (c[w] + 1.2 * (0.25 + 0.75 * c.total() / mean)) for w in shared)
                scores.append((-round(score, 6), product))
        yield from ((query, rank, p) for rank, (_, p) in enumerate(sorted(scores)[:10], 1))


def arrive(spark, folder, parts, schema, start):
    for part in parts:
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(f"{folder}/in")
        start(spark.readStream.schema(schema).parquet(f"{folder}/in")).awaitTermination()


def ask(spark, products, texts):
    """Rankings for made-up products (id, name) and request texts, in one frame."""
    catalog = spark.createDataFrame([(p, name, None, "f", k) for k, (p, name) in enumerate(products)], "product_id string, name string, description string, file string, line_no long")
    requests = spark.createDataFrame([(q, datetime(2024, 1, 1), t) for q, t in enumerate(texts)], "query_id long, ts timestamp_ntz, text string")
    return ranking.rank_products(requests, *ranking.index_products(ranking.latest_words(catalog)))


def test_ranking_of_short_and_long_requests(spark):
    """Up to eight words per request, some of them unknown, over products with many equal scores."""
    made = random.Random(3)
    some = lambda words, most: " ".join(made.choices(words, k=made.randint(1, most)))
    products = [(str(k), some("abcdefg", 7)) for k in range(200)]
    texts = [some("abcdefgxyz", 8) for _ in range(150)]
    expected = plain_ranking({p: (name, None) for p, name in products}, list(enumerate(texts)))
    assert rows(ask(spark, products, texts), "query_id", "rank", "product_id") == sorted(expected, key=repr)


def most_rows(plan):
    """The most rows that any step of an executed plan made."""
    inner = [getattr(plan, name)() for kind, name in (("AdaptiveSparkPlan", "executedPlan"), ("QueryStage", "plan")) if kind in plan.nodeName() or kind in plan.getClass().getName()]
    inner += [plan.children().apply(k) for k in range(plan.children().size())]
    made = plan.metrics().get("numOutputRows")
    return max([made.get().value() if made.isDefined() else 0, *map(most_rows, inner)])


def test_ranking_does_not_pair_every_request_with_every_product(spark):
    """All products hold the words of all requests, which differ in a word that no product has."""
    found = ask(spark, [(str(k), "red lamp") for k in range(300)], [f"red lamp unknown{k}" for k in range(300)])
    assert len(found.collect()) == 300 * 10
    assert most_rows(found._jdf.queryExecution().executedPlan()) < 300 * 300 / 10


def plain_history(records):
    """``records``: day, brand, category, product."""
    days, seen, total = defaultdict(list), defaultdict(set), Counter()
    for day, *group, product in records:
        days[day, *group].append(product)
    for (day, *group), products in sorted(days.items(), key=lambda x: x[0][0]):
        group = tuple(group)
        total[group] += len(products)
        yield day, *group, len(products), total[group], len(set(products) - seen[group])
        seen[group] |= set(products)
