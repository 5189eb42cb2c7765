import random

from shopwise.llm.graph import connected_components


def test_components_equal_a_plain_search(spark):
    draw = random.Random(1)
    edges = [(draw.randrange(400), draw.randrange(400)) for _ in range(230)]
    edges += [(1000 + i, 1001 + i) for i in range(60)] + [(2000, 2001 + i) for i in range(300)] + [(5, 5), (None, 7)]
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    for a, b in edges:
        if a is not None and a != b:
            a, b = sorted((root(a), root(b)))
            parent[b] = a
    frame = spark.createDataFrame(edges, "a long, b long")
    assert {tuple(r) for r in connected_components(spark, frame).collect()} == {(x, root(x)) for x in parent}
    assert connected_components(spark, frame.limit(0)).count() == 0
