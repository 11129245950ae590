"""Near-duplicate vectors in a crowd made up for this test: a third of all lie at cosine 0.8 to one another."""

import numpy as np

from spindle.llm.vector_dedup import MIN_COSINE, vector_duplicates


def test_links_in_a_crowd_are_found(spark):
    draw = np.random.default_rng(3)
    crowd, others = 2000, 4000
    noise = draw.normal(size=(crowd, 64))
    noise[1000:] = noise[:1000] + 0.9 * draw.normal(size=(1000, 64))  # these lie near a member of the crowd
    noise /= np.linalg.norm(noise, axis=1, keepdims=True)
    centre = np.zeros(64)
    centre[0] = 1
    vectors = np.r_[np.sqrt(0.8) * centre + np.sqrt(0.2) * noise, draw.normal(size=(others, 64))]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= MIN_COSINE).sum(axis=1) - 1
    rows = spark.createDataFrame([(i, v.tolist(), "") for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, _vector string")
    got = {r["vec_id"]: r["n_links"] for r in vector_duplicates(rows).collect()}
    assert links.sum() > 1000 and all(got[i] <= n for i, n in enumerate(links))
    assert sum(got.values()) >= 0.9 * links.sum()
