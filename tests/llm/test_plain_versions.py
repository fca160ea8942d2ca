"""Corpus operators against plain Python versions, on small invented rows (all made up for the tests)."""

import math
from collections import Counter, defaultdict
from random import Random

import pyarrow as pa
import pytest

from humeur.llm import language_id, mixing, site_quality, toxicity, url_filter
from humeur.llm.texts import chunks


def plain_strength(rows):
    """Pseudo-observations of the level above, from (good, n, rate above) of several documents each."""
    rows = [row for row in rows if row[1] > 1]
    total = sum(n for _, n, _ in rows)
    between = sum(n * ((good / n - centre) ** 2 - centre * (1 - centre) / n) for good, n, centre in rows) / total
    spread = sum(n * centre * (1 - centre) for _, n, centre in rows) / total
    return min(max(spread / max(between, 1e-6) - 1, 1), 1e6)


def test_site_scores(spark):
    random, base = Random(3), 0.4
    sites = {(host, path): random.uniform(-3, 3) for host in ("a", "b", "c", "d", None) for path in ("x", "y", None)}
    rows = [(*site, random.gauss(level, 1.5)) for site, level in sites.items() for _ in range(random.choice([1, 3, 40]))]
    paths, hosts = defaultdict(lambda: [0.0, 0]), defaultdict(lambda: [0.0, 0])
    for host, path, evidence in rows:
        for level, key in ((paths, (host, path)), (hosts, host)):
            level[key][0] += 1 / (1 + math.exp(-evidence - base))
            level[key][1] += 1
    everywhere = sum(good for good, _ in hosts.values()) / len(rows)
    k = plain_strength([(good, n, everywhere) for good, n in hosts.values()])
    host_rate = {host: (good + k * everywhere) / (n + k) for host, (good, n) in hosts.items()}
    k = plain_strength([(good, n, host_rate[host]) for (host, _), (good, n) in paths.items()])
    path_rate = {site: (good + k * host_rate[site[0]]) / (n + k) for site, (good, n) in paths.items()}
    found = site_quality.score_sites(spark.createDataFrame(rows, "host string, path string, evidence double"), base).collect()
    assert len(found) == len(rows)
    for row in found:
        rate = path_rate[row.host, row.path]
        assert (row.host_rate, row.path_rate) == pytest.approx((host_rate[row.host], rate))
        assert row.score == pytest.approx(1 / (1 + math.exp(-row.evidence) * (1 - rate) / rate))


def plain_rank(links, seeds, damping=0.85):
    """Personalised PageRank by repeating its definition."""
    out = Counter()
    for source, _, weight in links:
        out[source] += weight
    rank = dict(seeds)
    for _ in range(300):
        new = Counter({host: (1 - damping) * score for host, score in seeds.items()})
        for source, target, weight in links:
            new[target] += damping * rank.get(source, 0.0) * weight / out[source]
        rank = new
    return rank


def test_trust_on_branches_and_circles(spark):
    random = Random(8)
    pairs = {(random.randrange(25), random.randrange(25)) for _ in range(45)} | {(30, 31), (31, 32), (32, 30), (32, 40), (3, 30)}
    links = [(f"h{a}", f"h{b}", random.randint(1, 4)) for a, b in sorted(pairs) if a != b]
    seeds = [("h1", 3, 0), ("h3", 5, 1), ("h40", 0, 2), ("alone", 1, 1)]
    total = sum(good + bad for _, good, bad in seeds)
    trust = plain_rank(links, {host: good / total for host, good, _ in seeds if good})
    distrust = plain_rank([(b, a, weight) for a, b, weight in links], {host: bad / total for host, _, bad in seeds if bad})
    found = url_filter.spread_trust(spark.createDataFrame(links, "source string, target string, weight bigint"),
                                    spark.createDataFrame(seeds, "host string, trust bigint, distrust bigint")).collect()
    assert {row.host for row in found} == {host for rank in (trust, distrust) for host, score in rank.items() if score}
    for row in found:
        assert (row.trust, row.distrust) == pytest.approx((trust.get(row.host, 0), distrust.get(row.host, 0)), abs=1e-5)


def plain_grams(text):
    """Runs of one to three characters, anything but letters alike, with a letter among the first two."""
    marks = [c.lower() if c.isalpha() else "" for c in text]
    return [tuple(marks[k:k + n]) for n in (1, 2, 3) for k in range(len(marks) - n + 1) if any(marks[k:k + min(n, 2)])]


def test_language_posteriors(spark):
    known = [("xx", "abba ab, Bab"), ("xx", "aba"), ("yy", "cab éc. ca"), ("yy", "cab éc. ca"), ("yy", "1 c")]
    model = language_id.train_language_model(spark.createDataFrame(
        [(k, *row) for k, row in enumerate(known)], "doc_id bigint, lang string, text string"))
    counts = defaultdict(Counter)
    for lang, text in known:
        counts[lang].update(plain_grams(text))
    texts = ["ab", "Cab", "é", "ac b", "aéb c"]
    names, scores = language_id.predict(model, pa.array(texts))
    for text, name, score in zip(texts, names, scores, strict=True):
        logs = {lang: math.log(sum(own == lang for own, _ in known) / len(known)) + sum(
            math.log((seen[gram] + 0.5) / (seen.total() + 0.5 * language_id.BUCKETS)) for gram in plain_grams(text))
            for lang, seen in counts.items()}
        best = max(logs, key=logs.get)
        assert name == best and score == pytest.approx(1 / sum(math.exp(x - logs[best]) for x in logs.values()), rel=1e-4)


def test_lexicon_density():
    random = Random(5)
    weights = {" bad ": 2.0, " ba": 0.5, " sour": 1.5, " sour ": 1.0, " milk ": 3.0}
    vocabulary = ["bad", "badly", "bar", "sour", "sourly", "milk", "fine", "b", "milky"]
    texts = [" ".join(random.choices(vocabulary, k=random.randint(0, 12))) for _ in range(200)] + ["bad " * 5_000]
    automaton = toxicity.Lexicon(weights, ("sour milk",)).automaton()
    found = [x for chunk in chunks(pa.array(texts)) for x in toxicity.densities(automaton, *chunk)]
    for text, density in zip(texts, found, strict=True):
        words, total = text.split(), 0.0
        for k, word in enumerate(words):
            if words[k:k + 2] != ["sour", "milk"] and words[max(k - 1, 0):k + 1] != ["sour", "milk"]:
                total += max((w for term, w in weights.items() if f" {word} ".startswith(term)), default=0.0)
        assert density == pytest.approx(total / math.log(math.e + len(words)))


def plain_targets(sizes):
    """Shares by weight, with what exceeds twice a source's size shared again."""
    order = sorted(sizes, key=lambda source: (source is None, source or ""))
    weight = {source: (5, 2, 1)[k % 3] for k, source in enumerate(order)}
    left, full = 1.5 * sum(sizes.values()), {}
    while True:
        open_ = [source for source in order if source not in full]
        share = {source: left * weight[source] / sum(weight[s] for s in open_) for source in open_}
        over = [source for source in open_ if share[source] > 2 * sizes[source]]
        if not over:
            return full | share
        for source in over:
            full[source] = 2.0 * sizes[source]
            left -= full[source]


def test_mix_against_plain_targets(spark):
    random = Random(6)
    rows = [(k, random.choice(["a"] * 9 + ["b", "c", "É", "d", None]), "w " * random.randint(0, 30)) for k in range(900)]
    sizes = Counter()
    for _, source, text in rows:
        sizes[source] += len(text.split())
    targets, taken = plain_targets(sizes), Counter()
    for row in mixing.mix_report(spark.createDataFrame(rows, "doc_id bigint, source string, text string")).collect():
        assert row.source_size == sizes[rows[row.doc_id][1]]
        assert row.size == len(rows[row.doc_id][2].split()) and row.taken <= 2 * row.size
        assert row.target == pytest.approx(targets[rows[row.doc_id][1]])
        taken[rows[row.doc_id][1]] += row.taken
    assert all(abs(taken[source] - targets[source]) <= 15 for source in sizes)
