"""Near-duplicates among many pages that are built from one pool of entries."""

import numpy as np

from tidewater.llm import neardup

PAGES, POOL, HELD, CHANGED = 3000, 100, 50, 4


def test_every_page_is_grouped_with_its_edited_copy(spark):
    rng, rows = np.random.default_rng(5), []
    for page in range(PAGES):
        order = rng.permutation(POOL)
        for copy, chosen in enumerate((order[:HELD], order[CHANGED : HELD + CHANGED])):
            rows.append((copy * PAGES + page, " ".join(f"entry{k}" for k in chosen)))
    found = neardup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(8), words=1).collect()
    groups = {r["doc_id"]: r["component_id"] for r in found}
    assert [page for page in range(PAGES) if groups[page] != groups[page + PAGES]] == []
    assert len(set(groups.values())) == PAGES
