import numpy as np
import pytest
from pyspark.sql import functions as F

from enrollsight.llm import url_reputation
from enrollsight.llm.url_reputation import UrlRule, host_reputation, judge_pages, registered_domain

RULES = [UrlRule("allow", "com", "/"), UrlRule("block", "example.com", "/en/"), UrlRule("allow", "www.example.com", "/en/"), UrlRule("block", "net", "/es/")]


def test_rules_hosts_and_paths(spark):
    cases = {
        "https://WWW.Example.com/en/1?x=/de/": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://a.b.example.com/en/": ("a.b.example.com", "/en/", "example.com/en/", "block"),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "http://x.net#/es/": ("x.net", "", None, "allow"),
        "http://x.net/es/?a://b": ("x.net", "/es/", "net/es/", "block"),
        "ftp://x.org\n/a\nb?c": ("x.org\n", "/a\nb", None, "allow"),
        "no scheme/en/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "http://ÄB.org/": ("Äb.org", "/", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string").withColumn("host", F.lit(1))
    none = spark.createDataFrame([], "page_id long, is_bad boolean")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_pages(pages, none, RULES).collect()}
    assert found == dict(enumerate(cases.values()))
    assert judge_pages(pages.filter("false"), none, RULES).count() == 0


def test_shrinkage_follows_the_evidence(spark):
    rows = [("spam.bad.org", True)] * 60 + [("new.bad.org", None)] + [("one.good.org", True)] + [("www.good.org", False)] * 80
    rows += [(f"www.site{i}.net", i % 10 == 0) for i in range(200)] + [("lonely.example", None)]
    found = {r.host: r for r in host_reputation(spark.createDataFrame(rows, "host string, is_bad boolean")).collect()}
    assert found["spam.bad.org"].blocked and not found["one.good.org"].blocked and not found["www.good.org"].blocked
    assert found["www.good.org"].bad_share < found["one.good.org"].bad_share < 1
    assert found["new.bad.org"].bad_share > found["lonely.example"].bad_share
    assert not found["lonely.example"].blocked and found["lonely.example"].labelled == 0


def test_pages_of_a_blocked_host(spark):
    pages = spark.createDataFrame([(i, f"http://{'bad' if i % 2 else 'fine'}{i % 2}.org/{i}") for i in range(200)] + [(None, "http://bad1.org/")], "page_id long, url string")
    labels = spark.createDataFrame([(i, i % 2 == 1) for i in range(150)] + [(1, False), (None, True)], "page_id long, is_bad boolean")
    found = judge_pages(pages, labels, RULES)
    assert {(r.host, r.verdict) for r in found.collect()} == {("bad1.org", "block"), ("fine0.org", "allow")} and found.count() == 201


def test_registered_domains(spark):
    hosts = ["a.b.example.co.uk", "example.com", "x.example.com", "localhost", "", "a.co.com"]
    df = spark.createDataFrame([(h,) for h in hosts], "host string").select(registered_domain(F.col("host")))
    assert [r[0] for r in df.collect()] == ["example.co.uk", "example.com", "example.com", "localhost", "", "co.com"]


def test_posteriors_match_a_hand_computation(spark, monkeypatch):
    monkeypatch.setattr(url_reputation, "prior_strength", lambda members: 4.0)
    rows = [("a.x.org", True)] * 9 + [("a.x.org", False)] + [("b.x.org", False)] * 2 + [("y.org", False)] * 7 + [("z.com", None)]
    found = {r.host: r for r in host_reputation(spark.createDataFrame(rows, "host string, is_bad boolean")).collect()}
    overall = 9.5 / 20
    org = (4 * overall + 9) / (4 + 19)
    x = (4 * org + 9) / (4 + 12)
    wanted = {"a.x.org": (4 * x + 9) / 14, "b.x.org": 4 * x / 6, "y.org": 4 * (4 * org / 11) / 11, "z.com": overall}
    assert {h: r.bad_share for h, r in found.items()} == pytest.approx(wanted)
    share = wanted["a.x.org"]
    assert found["a.x.org"].bad_at_least == pytest.approx(share - 1.64 * (share * (1 - share) / 15) ** 0.5)
    assert found["a.x.org"].blocked and not found["b.x.org"].blocked


def test_prior_strength_is_recovered_from_drawn_hosts(spark):
    rng = np.random.default_rng(4)
    for strength in (5, 40):
        pages = rng.integers(20, 200, 2000)
        bad = rng.binomial(pages, rng.beta(0.3 * strength, 0.7 * strength, 2000))
        members = spark.createDataFrame([*zip(pages.tolist(), bad.tolist()), (0, 0)], "labelled long, bad long")
        assert url_reputation.prior_strength(members) == pytest.approx(strength, rel=0.15)
