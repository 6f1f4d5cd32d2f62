"""Column functions against plain-Python versions on generated odd inputs."""

import hashlib
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from enrollsight.functions.features import split_bucket
from enrollsight.functions.ratings import genre_items, utc_day, utc_hour, utc_month, utc_year
from enrollsight.operators.ratings import title_year

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


def python_bucket(seed, i):
    return int(hashlib.md5(f"{seed}:{i}".encode()).hexdigest()[:8], 16) % 100


@SETTINGS
@given(st.lists(st.integers(min_value=-(2**62), max_value=2**62), min_size=1, max_size=40), st.integers(0, 10**6))
def test_split_bucket_is_md5_of_seed_and_id(spark, ids, seed):
    df = spark.createDataFrame([(i,) for i in ids], "enrollee__id bigint")
    got = [r.b for r in df.select(split_bucket("enrollee__id", seed).alias("b")).collect()]
    assert got == [python_bucket(seed, i) for i in ids]


# Made-up genre lists with odd separators, spaces and empty items.
genre_text = st.lists(
    st.sampled_from(["Action", "Comedy", " Drama ", "", "  ", "(no genres listed)", "comedy", "Sci-Fi", "\tWar"]),
    min_size=1, max_size=6,
).map(lambda parts: "|".join(parts))


@SETTINGS
@given(st.lists(genre_text, min_size=1, max_size=20))
def test_genre_items_split_trim_and_dedupe(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "genres string")
    got = [sorted(r.g) for r in df.select(genre_items("genres").alias("g")).collect()]
    expected = [sorted({p.strip() for p in t.split("|") if p.strip()}) for t in texts]
    assert got == expected


# Made-up titles, some with a trailing year and odd spacing.
title_text = st.builds(
    lambda name, year, pad: pad + name + (f" ({year})" if year else "") + pad,
    st.sampled_from(["Harbor", "Crown: Copper Orbit", "Über Wild", "Ημέρα", "東京", "(1999)", "Film (12)"]),
    st.one_of(st.none(), st.integers(1900, 2030)),
    st.sampled_from(["", " ", "  "]),
)


@SETTINGS
@given(st.lists(title_text, min_size=1, max_size=20))
def test_title_year_matches_a_python_regex(spark, titles):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(titles)], "movieId bigint, title string")
    got = [(r.clean_title, r.release_year) for r in title_year(df).orderBy("movieId").collect()]
    expected = []
    for t in titles:
        t = t.strip()
        m = re.match(r"^(.*?)\s*\((\d{4})\)$", t)
        expected.append((m.group(1).rstrip(), int(m.group(2))) if m else (t, None))
    assert got == expected


def test_utc_parts_ignore_the_session_time_zone(spark):
    import datetime

    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        ts = datetime.datetime(2020, 1, 1, 3, 30, tzinfo=datetime.timezone.utc)
        df = spark.createDataFrame([(ts,)], "rated_at timestamp")
        r = df.select(utc_day().alias("d"), utc_month().alias("m"), utc_year().alias("y"),
                      F.unix_seconds(utc_hour()).alias("h")).first()
        assert (str(r.d), str(r.m), r.y) == ("2020-01-01", "2020-01-01", 2020)
        assert r.h == int(datetime.datetime(2020, 1, 1, 3, tzinfo=datetime.timezone.utc).timestamp())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
