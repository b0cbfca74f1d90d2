"""Secret, licence and URL scans of made-up inputs. No credential here is real."""

from __future__ import annotations

import hashlib
import random
import re

from critgrid.llm import license_scan, secret_scan, url_filter

ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)


def places_directly(text: str) -> list[tuple[int, int, str, int]]:
    found = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 8]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    return sorted(found + [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32])


def test_places_equal_direct_search(spark):
    rng = random.Random(3)
    parts = ["Password", "token", "=", ":", " ", '"', "secret=short:abcdefghij", "AKIA" + "Z9" * 7, "AKIA12", "0123456789abcdef" * 2, "é", "🎉", "x", "\n"]
    texts = {i: "".join(rng.choices(parts, k=rng.randrange(14))) for i in range(400)} | {900: None}
    docs = spark.createDataFrame([(i, t, "o", "r") for i, t in texts.items()], "doc_id long, text string, owner string, row string")
    for row in secret_scan.find_secrets(docs, "owner", "row").collect():
        places = places_directly(texts[row.doc_id] or "")
        joined = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in places)
        assert row.base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(sum(p[1] == k for p in places) for k in range(3))
        assert set(filter(None, joined.split(","))) <= set(row.spans.split(","))


def test_owners_tell_live_values_from_examples(spark):
    live, example = "q7Zx81LmPw", "ExampleKey99"
    rows = [(1, f"token = {live}", "a"), (2, f"we pasted {live} here", "a"), (3, f"see {example}", "a"), (None, None, None)]
    rows += [(10 + i, f"token = {example}", f"owner{i}") for i in range(5)]
    got = {r.doc_id: r for r in secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string"), "source", "doc_id").collect()}
    assert (got[1].n_live, got[1].n_copied) == (1, 0)
    assert got[2].spans == "reused:10:20" and got[3].spans == ""
    assert (got[10].n_live, got[10].n_copied, got[10].most_repositories) == (0, 1, 6)


def test_bare_repetitions_in_any_surroundings(spark):
    # Made-up values.
    values = ["eyJhbGci.eyJzdWIi.c2lnbmF0", "correcthorse", "8675309867", "Ab/cd+EfGh12=="]
    rows = [(i, f"password: {value}.", "a") for i, value in enumerate(values)]
    around = ["auth={}", "see ?key={}&x", "({})", "/login/{}/x", "it is {}."]
    rows += [(10 * (i + 1) + k, form.format(value), "a") for i, value in enumerate(values) for k, form in enumerate(around)]
    rows += [(90, "correcthorses and xcorrecthorse", "a")]
    got = {r.doc_id: r.spans for r in secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string"), "source", "doc_id").collect()}
    for i, value in enumerate(values):
        for k, form in enumerate(around):
            start = form.index("{")
            assert got[10 * (i + 1) + k] == f"reused:{start}:{start + len(value.rstrip('='))}"
    assert got[90] == ""


def test_a_value_in_many_repositories_of_one_owner_is_an_example(spark):
    # Made-up values.
    rows = [(i, "token = ManualKey42", "a") for i in range(11)] + [(20, "see ManualKey42", "a")] + [(30 + i, "token = OwnKey4242", "a") for i in range(3)]
    got = {r.doc_id: r for r in secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string"), "source", "doc_id").collect()}
    assert (got[0].n_live, got[0].n_copied, got[20].spans) == (0, 1, "")
    assert (got[30].n_live, got[30].n_copied) == (1, 0)


def test_licences_are_inherited_from_the_nearest_directory(spark):
    rows = [
        (1, "r/LICENSE", "Released under the MIT License."),
        (2, "r/a/COPYING.txt", "intro\nLicensed under the Apache License, Version 2.0."),
        (3, "r/a/b/c.txt", "no word of it"),
        (4, "r/x/y.txt", None),
        (5, "r/a/own.txt", "Licensed under CC BY-NC 4.0.\nmore"),
        (6, "other/z.txt", ""),
        (7, None, "All licensees agree that this is only prose about many other things."),
    ]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, path string, text string, license string")
    got = {r.doc_id: (r.license, r.origin, r.license_directory) for r in license_scan.scan_licenses(docs).collect()}
    assert got == {
        1: ("MIT", "notice", None), 2: ("Apache-2.0", "notice", None), 3: ("Apache-2.0", "directory", "r/a"), 4: ("MIT", "directory", "r"),
        5: ("CC-BY-NC-4.0", "notice", None), 6: (None, None, None), 7: (None, None, None),
    }
    assert license_scan.scan_licenses(docs.limit(0)).count() == 0


def test_url_rules_and_words(spark):
    urls = {
        1: "https://a.NET/x", 2: "http://b.example.net/en/1?q", 3: "https://example.com/de/", 4: "x.org/fr/1", 5: "ftp://m.org/fr/1#t", 6: None, 7: "http://a.net",
        8: "https://casinowin.example.com/en/1", 9: "https://quiet-garden.example.com/en/2", 10: "http://évil.com?x", 11: "http://quiet-river.example.com/en/3",
    }
    urls |= {100 + i: f"https://casinowin.example.com/en/{i}" for i in range(20)} | {200 + i: f"https://quiet-town.example.com/en/{i}" for i in range(30)}
    got = {r.page_id: r for r in url_filter.filter_urls(spark.createDataFrame([(i, u, "clash") for i, u in urls.items()], "page_id long, url string, host string")).collect()}
    rules = {1: "net/", 2: "example.net/en/", 3: "example.com/de/", 5: "org/fr/"}
    assert {i: r.rule for i, r in got.items() if r.rule} == rules
    assert {i for i, r in got.items() if r.verdict == "block"} == {1, 3, 8, *range(100, 120)}
    assert (got[2].host, got[2].path, got[4].host, got[6].host, got[10].host) == ("b.example.net", "/en/1", "", "", "évil.com")
    assert url_filter.segment("casinowin", {"casino": -3.0, "win": -4.0, "in": -2.0}) == ["casino", "win"]
