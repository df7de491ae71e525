"""Name matching against a comparison of all pairs. The names are made up for the test."""

import random

from txn_refinery.operators.names import customer_names, name_candidates


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        previous, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            previous, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, previous + (x != y))
    return row[-1]


def test_every_close_pair_is_found_and_no_other(spark):
    rng = random.Random(3)
    names = ["a", "ab", "é", "zoë li", "joão da silva", "joao da silva", "ana", "anna", "aaaaaa", "aaaa", "x" * 120, "x" * 118 + "yy"]
    for _ in range(60):
        name = list(rng.choice(names))
        for _ in range(rng.randint(1, 4)):
            at = rng.randrange(len(name) + 1)
            name[at : at + rng.randint(0, 1)] = rng.choice(["", "b", "ç"])
        names.append("".join(name) or "q")
    unknown = [(n, 1 + i) for i, n in enumerate(names[::2])]
    known = [(n, f"{i % 25:011d}") for i, n in enumerate(names[1::2] + names[:6])]
    rows = name_candidates(spark.createDataFrame(unknown, "nome string, linhas long"), spark.createDataFrame(known, "nome string, cpf_digitos string")).collect()
    want = {}
    for a, _ in unknown:
        for b, cpf in known:
            if edits(a, b) <= 2:
                want[a, cpf] = min(want.get((a, cpf), 9), edits(a, b))
    assert {(r.nome, r.cpf_digitos): r.distancia for r in rows} == want and len(rows) == len(want)
    assert all(r.linhas == sum(n for name, n in unknown if name == r.nome) for r in rows)


def test_names_are_compared_in_one_form(spark):
    rows = [("  JOÃO  da Silva", "111.222.333-96"), ("João da\tsilva", "11122233396"), ("João da Silva", "1"), (" ", "11122233396"), (None, None)]
    got = customer_names(spark.createDataFrame(rows, "cliente_nome string, cliente_cpf string")).collect()
    assert {(r.nome, r.cpf_digitos, r.linhas) for r in got} == {("joão da silva", "11122233396", 2), ("joão da silva", None, 1)}


def test_shortened_names_are_not_broadcast(spark):
    names = spark.createDataFrame([("ana", "11122233396", 1)], "nome string, cpf_digitos string, linhas long")
    found = name_candidates(names, names)
    assert found.count() == 1
    assert "SortMergeJoin [_traco" in found._jdf.queryExecution().executedPlan().toString()
