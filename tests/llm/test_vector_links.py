import numpy as np

from sievekit.llm import vector_links
from sievekit.llm.components import Forest


def test_links_equal_brute_force(spark, monkeypatch):
    """A large group, tiles smaller than its buckets, and vectors that can't link."""
    monkeypatch.setattr(vector_links, "TILE", 50)
    rng = np.random.default_rng(3)
    centre = rng.normal(size=32)
    vectors = [centre + rng.normal(0, 0.15, 32) for _ in range(220)] + list(rng.normal(size=(300, 32)))
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(900, None), (901, []), (902, [0.0] * 32), (903, [float("nan")] * 32), (904, [None] * 32), (None, rows[0][1])]
    x = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    close = np.triu(x @ x.T >= 0.95, 1)
    forest = Forest()
    for a, b in zip(*np.nonzero(close)):
        forest.link(int(a), int(b))
    links = (close | close.T).sum(axis=1)
    table = spark.createDataFrame(rows + odd + rows[:3], "vec_id long, embedding array<double>")
    got = vector_links.link_vectors(table).collect()
    assert len(got) == len(rows) + len(odd) + 3
    found = {r.vec_id: r for r in got}
    assert sum(found[k].n_links for k in range(520)) >= 0.99 * links.sum() > 1_000
    assert all(found[k].n_links <= links[k] for k in range(520))
    assert all(found[k].component_id == forest.root(k) for k in range(520) if links[k] > 5)
    assert all(found[k].n_links == 0 and found[k].kept for k in range(900, 905))
    assert not found[None].kept
