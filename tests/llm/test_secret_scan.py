"""Secrets of known forms against a plain restatement of the rules, and others by the models.

Every credential here is made up for the test.
"""

import hashlib
import random
import re
import string

import numpy as np

from llm import secret_scan
from tests.llm.texts import ODD, documents, prose

HEX = "0123456789abcdef"


def made_up(seed, letters, n):
    return "".join(random.Random(seed).choices(letters, k=n))


def expected(text):
    rules = {
        "assign": (r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
        "access": ("AKIA[A-Z0-9]+", 0, 20),
        "hex": ("[0-9a-f]+", 0, 24),
    }
    found = [(m.start(), i, f"{k}:{m.start()}:{m.end()}") for i, (k, (p, g, n)) in enumerate(rules.items()) for m in re.finditer(p, text or "") if len(m[g]) >= n]
    return [s for _, _, s in sorted(found)]


def test_known_secrets_match_the_rules(spark):
    hexes = made_up(1, HEX, 40)
    texts = [
        *ODD, f'é\U0001f600 Token = "{hexes}" x', "password=abc12", "API_KEY:'abcdef' apikey = abcdef", "secret=token :abcdefgh", "token==abcdef",
        "toKen=abcdef paſsword=abcdef", f"x{hexes}g{hexes[:24]}", "AKIA" + "A" * 15, "AKIA" + "A" * 16 + "a", "AKIAAKIA" + "7" * 12, "password" + " " * 5000 + "=abcdef",
    ]
    rows = {r.doc_id: r.secrets for r in secret_scan.find_secrets(documents(spark, texts, secrets="clash")).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        known = [f"{s.kind}:{s.start}:{s.end}" for s in rows[10 * (i + 1)] if s.kind != "random"]
        assert known == expected(text), text


def test_models_tell_unseen_random_strings_from_ordinary_ones():
    words = prose(3, 20_000).encode("ascii", "ignore").decode().split()
    random_values = [made_up(i, HEX if i % 2 else string.ascii_uppercase + string.digits, 30) for i in range(500)]

    def counts(texts):
        cells = np.zeros((secret_scan._LETTERS,) * 2)
        for text in texts:
            letters = secret_scan._LETTER[np.frombuffer(text.encode(), np.uint8)]
            np.add.at(cells, (letters[:-1], letters[1:]), 1)
        return cells

    names = ["_".join(words[i : i + 4]) for i in range(0, 8000, 4)]
    model = secret_scan.RandomnessModel.fit(counts(random_values), counts(names[:1000]))
    held_out = [made_up(1000 + i, string.ascii_letters + string.digits, 32) for i in range(200)]  # an alphabet that training lacks
    assert all(model.score(s) >= secret_scan.LEAST_RATIO for s in held_out)
    assert not any(model.score(s) >= secret_scan.LEAST_RATIO for s in names[1000:])


def test_random_strings_are_found_beside_known_ones(spark):
    value = made_up(5, string.ascii_letters + string.digits, 40)
    texts = [prose(i, 400) for i in range(30)] + [f"see {value} here", f"password={value}", None]
    rows = {r.doc_id: [tuple(s) for s in r.secrets] for r in secret_scan.find_secrets(documents(spark, texts)).collect()}
    assert rows[310] == [("random", 4, 44)] and rows[320] == [("assign", 0, 49)]
    assert not any(rows[10 * i] for i in range(1, 31))


def test_repeated_rows_rows_without_id_and_empty_tables(spark):
    rows = [(1, "token=abcdef"), (1, "token=abcdef"), (None, "token=abcdef"), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(len(r.secrets) for r in secret_scan.find_secrets(docs).collect()) == [0, 1, 1, 1]
    assert secret_scan.find_secrets(docs.limit(0)).count() == 0


def test_query_digests_known_secrets(spark, data_dir):
    rows = secret_scan.document_secrets(spark, f"{data_dir}/sf0.01").collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").collect()}
    assert len(rows) == len(texts)
    for r in rows:
        known = expected(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(",".join(known).encode()).hexdigest()
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(s.startswith(k) for s in known) for k in ("assign", "access", "hex")]
        assert [s for s in r.spans.split(",") if s and not s.startswith("random")] == known
