"""Site verdicts follow rules first and links second; the mixture meets its targets."""

from pyspark.sql import functions as F

from emporium.llm import mixture, site_trust


def test_rules_and_hosts(spark):
    urls = {"HTTP://www.Example.ORG/es/1?x": ("www.example.org", "/es/1", "example.org/es/", "block"),
            "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
            "http://a.com/fr/": ("a.com", "/fr/", "com/fr/", "allow"), "http://xorg": ("xorg", "", None, "allow"),
            "no url": ("", "", None, "allow"), None: ("", "", None, "allow"), "x://h?a/b://c": ("h", "", None, "allow")}
    pages = spark.createDataFrame([(u, None, "clash") for u in urls], "url string, html string, host string")
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in site_trust.judge_pages(pages).collect()}
    assert got == urls


def test_distrust_flows_against_links(spark):
    # Made-up pages: one site links to a blocked one, another to a trusted one.
    link = '<a href="http://{}/">x</a>'.format
    rows = [("http://bad.com/de/1", ""), ("http://good.com/fr/1", ""), ("http://spam.net/", link("bad.com")),
            ("http://news.net/", link("good.com")), ("http://good.com/x", link("fan.net")), ("http://fan.net/", "")]
    pages = spark.createDataFrame(rows, "url string, html string")
    got = {r.host: r.verdict for r in site_trust.judge_pages(pages).where("rule is null").collect()}
    assert got == {"spam.net": "block", "news.net": "allow", "good.com": "allow", "fan.net": "allow"}


def test_distrust_reaches_distant_hosts_with_many_labels(spark):
    # Made-up pages: a long row of sites, each linking to the one before, the first to a blocked one.
    hosts = ["bad.com"] + [f"{'a.' * 120 if i == 25 else ''}site{i}.net" for i in range(26)]
    rows = [("http://bad.com/de/1", "")] + [
        (f"http://{host}/", f'<a href="http://{before}/">x</a>') for before, host in zip(hosts, hosts[1:])]
    judged = site_trust.judge_pages(spark.createDataFrame(rows, "url string, html string")).collect()
    assert {r.host for r in judged if r.verdict == "block"} == set(hosts)
    assert all(r.distrust > 0 for r in judged)


def water_level(sizes, weights, total):
    targets, free = dict.fromkeys(sizes, 0.0), set(sizes)
    while free:
        level = total / sum(weights[s] for s in free)
        over = {s for s in free if level * weights[s] > 2 * sizes[s]}
        if not over:
            return targets | {s: level * weights[s] for s in free}
        for s in over:
            targets[s] = 2.0 * sizes[s]
            total -= targets[s]
        free -= over
    return targets


def test_mixture_meets_targets_and_repeats(spark, small):
    got = mixture.mixed_documents(spark, small).collect()
    sizes, taken, target = {}, {}, {}
    for r in got:
        assert r.taken <= 2 * r.size
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        target[r.source] = r.target
    order = sorted(sizes, key=lambda s: (s is None, s))
    want = water_level(sizes, {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}, 1.5 * sum(sizes.values()))
    for s in sizes:
        assert abs(target[s] - want[s]) < 1e-6 and abs(taken[s] - want[s]) <= 1
    assert sorted(got) == sorted(mixture.mixed_documents(spark, small).collect())


def test_mixed_texts_hold_the_words_taken(spark, odd_docs):
    mixed = mixture.mixed_texts(odd_docs)
    assert mixed.columns == odd_docs.columns
    taken, _ = mixture.mix(odd_docs)
    assert mixed.agg(F.sum(mixture.n_words(F.col("text")))).first() == taken.agg(F.sum("words")).first()
    assert mixture.mixed_texts(odd_docs.limit(0)).count() == 0


def test_mixture_of_null_and_repeated_ids(spark, scratch):
    # Made-up documents: one stands in the table 40 times, and a third of the others have no id.
    rows = [(None if i % 3 == 0 else i, "word " * (5 + i % 40), "ab"[i % 2]) for i in range(300)]
    rows += [(1, "again and " * 30, "b")] * 40
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    got = mixture.mixed_documents(spark, scratch).collect()
    assert len(got) == len(rows) and all(r.taken <= 2 * r.size for r in got)
    target = {r.source: r.target for r in got}
    for source in target:
        assert abs(sum(r.taken for r in got if r.source == source) - target[source]) <= 1
    mixed = mixture.mixed_texts(docs).withColumn("n", mixture.n_words(F.col("text")))
    assert mixed.groupBy().agg(F.sum("n")).first()[0] == sum(r.taken for r in got)
    assert mixed.where("doc_id = 1 and text like 'again%'").count() <= 80 and mixed.where("doc_id is null").count() > 0
