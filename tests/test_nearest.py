"""The grid k-nearest-neighbour vote equals a brute-force vote."""

import numpy as np
import pandas as pd

from lessonscope.operators.nearest import knn_label
from lessonscope.plans.nearest import department_knn_fill


def brute_force(queries: pd.DataFrame, labelled: pd.DataFrame, k: int) -> dict:
    out = {}
    for q in queries.itertuples():
        d2 = (labelled.lat - q.lat) ** 2 + (labelled.lon - q.lon) ** 2
        near = labelled.assign(d2=d2).sort_values(["d2", "id"]).head(k).reset_index(drop=True)
        if near.empty:
            out[q.id] = None
            continue
        votes = near.groupby("label").agg(n=("id", "size"), best=("d2", lambda s: s.index.min()))
        votes["best"] = [near.index[near.label == lab].min() for lab in votes.index]
        out[q.id] = votes.sort_values(["n", "best"], ascending=[False, True]).index[0]
    return out


def test_matches_brute_force_on_random_points(spark):
    rng = np.random.default_rng(7)
    n = 400
    lat = np.round(rng.normal(46, 2, n), 3)
    lon = np.round(rng.normal(2, 2, n), 3)
    lat[:40] = 45.0  # many points at one spot
    lon[:40] = 1.0
    labels = rng.choice(["01", "02", "03", "69", "75"], n)
    frame = pd.DataFrame({"id": np.arange(n), "lat": lat, "lon": lon, "label": labels})
    labelled = frame.iloc[:300]
    queries = frame.iloc[300:][["id", "lat", "lon"]]
    got = {r.id: r.department for r in knn_label(
        spark.createDataFrame(queries), spark.createDataFrame(labelled), k=5, cell=0.05
    ).collect()}
    assert got == brute_force(queries, labelled, 5)


def test_fewer_labelled_points_than_k(spark):
    labelled = pd.DataFrame({"id": [1, 2], "lat": [0.0, 10.0], "lon": [0.0, 10.0],
                             "label": ["a", "b"]})
    queries = pd.DataFrame({"id": [9], "lat": [9.0], "lon": [9.0]})
    got = knn_label(spark.createDataFrame(queries), spark.createDataFrame(labelled), k=5,
                    cell=0.5).collect()
    assert [(r.id, r.department) for r in got] == [(9, "b")]


def test_fill_on_dataset_matches_brute_force(spark, odd):
    got = {r.meeting_point_id: r.department for r in department_knn_fill(spark, odd).collect()}
    from lessonscope.operators.geocoding import build_department_lookup
    from lessonscope.sources.dataset import Dataset
    ds = Dataset(spark, odd)
    lookup = build_department_lookup(ds.meeting_points, ds.geocoder_replies).toPandas()
    lookup = lookup.dropna(subset=["mp_latitude", "mp_longitude"])
    lookup = lookup.rename(columns={"meeting_point_id": "id", "mp_latitude": "lat",
                                    "mp_longitude": "lon", "department": "label"})
    labelled = lookup[lookup.label != ""]
    queries = lookup[lookup.label == ""]
    assert got == brute_force(queries, labelled, 5)
