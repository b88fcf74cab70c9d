"""Lenient parsing agrees with a plain-Python statement of the rules on generated text."""

from __future__ import annotations

import datetime as dt
import random
import re
from decimal import ROUND_HALF_UP, Decimal

from carestar.functions import parse_date, parse_decimal, parse_int

INT_RULE = re.compile(r"[+-]?[0-9]+")
DEC_RULE = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")


def expected_int(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not INT_RULE.fullmatch(t):
        return None
    v = int(t)
    return v if -(2**31) <= v < 2**31 else None


def expected_decimal(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not DEC_RULE.fullmatch(t):
        return None
    v = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return v if abs(v) < Decimal("1000000") else None


def expected_date(text):
    if text is None:
        return None
    t = text.strip(" ")
    m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", t)
    if m:
        month, day, year = (int(g) for g in m.groups())
    else:
        m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2})", t)
        if not m:
            return None
        year, month, day = (int(g) for g in m.groups())
    try:
        return dt.date(year, month, day)
    except ValueError:
        return None


def generated_texts(n: int = 3000) -> list[str]:
    rng = random.Random(7)
    alphabet = "0123456789" * 3 + ".+- e,/"
    texts = []
    for _ in range(n):
        kind = rng.random()
        if kind < 0.5:
            body = "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12)))
        elif kind < 0.75:
            body = f"{rng.randint(0, 14)}/{rng.randint(0, 32)}/{rng.randint(1999, 2027)}"
        else:
            body = f"{rng.randint(1999, 2027)}-{rng.randint(0, 13):02d}-{rng.randint(0, 32):02d}"
        pad = " " * rng.randint(0, 2)
        texts.append(pad + body + " " * rng.randint(0, 2) if rng.random() < 0.3 else body)
    return texts + [None, "", "   ", "9999999.994", "999999.995", "-0.005", "+7"]


def test_parsers_follow_the_rules(spark):
    texts = generated_texts()
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {
        r["i"]: (r["n"], r["d"], r["day"])
        for r in df.select("i", parse_int("t").alias("n"), parse_decimal("t").alias("d"),
                           parse_date("t").alias("day")).collect()
    }
    for i, t in enumerate(texts):
        assert got[i] == (expected_int(t), expected_decimal(t), expected_date(t)), repr(t)
