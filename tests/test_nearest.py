import numpy as np

from starsift.operators import nearest
from tests.support import create_df


def test_cross_cell_search_prunes_candidates_outside_top_k(spark, monkeypatch):
    search_results = []
    original_search = nearest.search_cells

    def spy_search_cells(probes, members, k):
        search_results.append(original_search(probes, members, k))
        return search_results[-1]

    monkeypatch.setattr(nearest, "search_cells", spy_search_cells)
    vectors = np.random.default_rng(11).normal(size=(2000, 8)).tolist()
    rows = [(str(i), vector) for i, vector in enumerate(vectors)]
    nearest.find_nearest_items(
        create_df(spark, "asin string, vector array<double>", rows), 5, cell_items=50
    )
    assert search_results[-1].count() < 3 * 5 * 2000
