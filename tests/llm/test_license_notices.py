"""License notices against a plain search of every block and every place."""

import random
import re

import pytest

from paystar.llm import license_notices
from paystar.llm.license_notices import OVERLAP, Template
from texts import SCHEMA, documents

NOTICE = next(t.text for t in license_notices.NOTICES if not t.in_order)
TEMPLATES = [*license_notices.PHRASES, *license_notices.NOTICES]


def words(text):
    lower = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain_search(text, templates):
    own, found = words(text), set()
    for number, template in enumerate(templates):
        wanted = words(template.text)
        if template.in_order:
            found |= {(number, i, i + len(wanted) - 1, 1.0) for i in range(len(own))
                      if own[i:i + len(wanted)] == wanted}
            continue
        for start in range(0, len(own), OVERLAP):
            block = own[start:start + 2 * OVERLAP]
            share = len(set(block) & set(wanted)) / len(set(wanted))
            if share >= template.share:
                found.add((number, start, start + len(block) - 1, share))
    return len(own), found


def check(spark, rows, templates):
    found = license_notices.find_notices(spark.createDataFrame(rows, SCHEMA).repartition(3), templates).collect()
    key = lambda row: (str(row[0]), row[1], sorted(row[2]))
    assert all(len(set(r["notices"])) == len(r["notices"]) for r in found)
    assert sorted(((r["doc_id"], r["n_words"], set(map(tuple, r["notices"]))) for r in found), key=key) == sorted(
        ((i, *plain_search(t, templates)) for i, t, *_ in rows), key=key)


def test_notices_equal_a_plain_search(spark):
    rows = documents()
    prose = rows[5][1] or ""
    texts = [NOTICE, f"{prose} {NOTICE.upper()} {prose}", " ".join([prose] * 30 + [NOTICE] + [prose] * 9),
             "All rights reserved. ALL RIGHTS\nreserved, cc-by cc/by-nc 4.0", "rights all reserved", "cc bys",
             "x " * (2 * OVERLAP - 1) + "general public license " + "y " * 300, "übergeneral public licenseé"]
    check(spark, rows + [(1000 + i, t, None, 0, None) for i, t in enumerate(texts)], TEMPLATES)


def test_no_match_is_lost_or_made_up_among_similar_blocks(spark):
    rng = random.Random(4)
    letters = "abcdefghijklmnop"
    templates = [Template("x", " ".join(rng.sample(letters, rng.randint(1, 12))), rng.choice([0.4, 0.6, 0.8, 1.0]))
                 for _ in range(12)]
    templates += [Template("y", " ".join(rng.choices(letters, k=3)), in_order=True) for _ in range(4)]
    rows = []
    for i in range(120):
        own = rng.sample(letters, rng.randint(1, len(letters)))
        rows.append((i, " ".join(rng.choices(own, k=rng.choice([0, 3, 20, 129, 700]))), None, None, None))
    check(spark, rows, templates)


def test_empty_tables_and_unusable_templates(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert license_notices.find_notices(empty, TEMPLATES).collect() == []
    for templates in ([], [Template("none", "...")], [Template("long", "w " * (OVERLAP + 1))]):
        with pytest.raises(ValueError):
            license_notices.find_notices(empty, templates)
