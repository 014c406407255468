"""Identity clusters equal a union-find over the same links."""

from __future__ import annotations

from collections import Counter

from lakeledger import jobs

from .conftest import duck, folder


def test_clusters_match_union_find(spark):
    src = folder("odd")
    rows = duck(src).execute(
        "SELECT DISTINCT ON (source_file, line_no) source_file, line_no, email, customer_id, name FROM landed_customers"
    ).fetchall()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first_with_key = {}
    for sf, ln, email, cid, name in rows:
        node = f"{sf}#{ln}"
        parent.setdefault(node, node)
        keys = []
        if email is not None and email.strip(" ").lower():
            keys.append(("e", email.strip(" ").lower()))
        if cid is not None and name is not None and cid.strip(" ") and name.strip(" ").upper():
            keys.append(("p", cid.strip(" "), name.strip(" ").upper()))
        for k in keys:
            if k in first_with_key:
                a, b = find(node), find(first_with_key[k])
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                first_with_key[k] = node
    comp = {n: find(n) for n in parent}
    size = Counter(comp.values())
    want = {(sf, ln): (comp[f"{sf}#{ln}"], size[comp[f"{sf}#{ln}"]]) for sf, ln, *_ in rows}
    got = {(r.source_file, r.line_no): (r.cluster_id, r.cluster_size)
           for r in jobs.customer_identity_clusters(spark, src).collect()}
    assert got == want
