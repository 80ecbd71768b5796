"""All credentials here are made up for the tests."""

import base64
import random
import re

import numpy as np

from ledgerlake.llm.secret_scan import (ALPHABET, count_steps, find_secrets, known_secrets, likelihood, random_steps,
                                        with_secrets)

SCHEMA = "doc_id long, text string, secrets string, step long"
PROSE = ("The parser reads max_partition_bytes and getUserName2 from config_v3, then opens /data/2024/05/part-0001 "
         "before userAccountBalance or http2ServerFactory are used in release-2024-05 of the service. ") * 30


def _plain(text):
    """Known forms by their unbounded patterns, with too short matches dropped afterwards."""
    assign = r"""(?ai:(?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(*m.span(), "assign") for m in re.finditer(assign, text) if len(m[1]) >= 6]
    found += [(*m.span(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if m.end() - m.start() >= 20]
    return found + [(*m.span(), "hex") for m in re.finditer("[0-9a-f]+", text) if m.end() - m.start() >= 24]


def test_known_forms_equal_their_patterns():
    rng = random.Random(5)
    parts = ["password", "PassWD", "toKen", "token", "SECRET", "api_key", "ApiKey", '"', "'", " ", "  ", ":", "=", "abc",
             "abcdef", "AKIA", "AKIA" + "Q7" * 8, "é", "\n", "0f" * 6, "0f" * 12, "F" * 30, "x=y.z", "\U0001F511"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=12))
        assert known_secrets(text) == _plain(text), text


def test_steps_are_counted_within_strings():
    steps = count_steps(b"ab ab-a abcdefgh", longest=4)
    a, b, dash = (ALPHABET.index(x) for x in b"ab-")
    assert steps[a, b] == 2 and steps[b, dash] == 1 and steps[dash, a] == 1 and steps.sum() == 4
    assert count_steps(b"").sum() == 0


def test_held_out_random_strings_and_identifiers_are_told_apart():
    ratio = likelihood(random_steps()) - likelihood(count_steps(PROSE.encode(), 15))
    rng = np.random.default_rng(3)
    keys = [base64.b64encode(rng.bytes(24)).decode() for _ in range(500)]
    names = ["getUserAccountBalance2", "max_partition_bytes_v3", "config-release-2024-05", "http2ServerConfigFactory"]
    assert sum(bool(find_secrets(f"key {k} end", ratio, 12.0)) for k in keys) >= 490
    assert not any(find_secrets(f"use {n} here", ratio, 12.0) for n in names)


def test_rows_keep_their_columns_and_nulls_have_no_secrets(spark):
    key = "ghp_" + "x8Kd92LmQ4rTz7VbN1cW"
    rows = [(1, PROSE, "old", 1), (2, None, None, None), (3, "", None, None), (None, "é token = 'abcdef' " + key, None, 2),
            (None, "é token = 'abcdef' " + key, None, 2), (5, "a1" * 300_000, None, None), (6, "\n" * 500_000, None, None)]
    got = with_secrets(spark.createDataFrame(rows, SCHEMA)).collect()
    spans = [[(s.kind, s.start, s.end) for s in r.secrets] for r in got]
    assert [r.step for r in got] == [1, None, None, 2, 2, None, None]
    assert spans[:3] == [[], [], []] and spans[3] == spans[4] == [("assign", 2, 17), ("random", 19, 19 + len(key))]
    assert spans[6] == []


def test_no_rows(spark):
    assert with_secrets(spark.createDataFrame([], SCHEMA)).collect() == []
