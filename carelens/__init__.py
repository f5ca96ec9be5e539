"""Patient-similarity and ICU-risk analytics on Spark DataFrames.

Subpackages: ``sources`` (reads and writes), ``functions`` (column
expressions), ``operators`` (kNN, roll-ups, scores, models, embedding,
generation), ``plans`` (compositions over the record and warehouse tables),
``streaming`` (incremental versions) and ``jobs`` (one runnable job per
report, each taking a Spark session and a source folder).
"""

from __future__ import annotations

import os
import shutil
import tempfile

_shipped: set[int] = set()


def ship_to_executors(spark) -> None:
    """Make this package importable in Python workers (once per Spark context).

    Jobs that run NumPy or pandas code inside tasks (kNN blocks, embedding,
    generation, streaming state) need it when the package is not installed
    on the executors; Spark distributes the archive like ``--py-files``.
    """
    sc = spark.sparkContext
    if id(sc) in _shipped:
        return
    here = os.path.dirname(os.path.abspath(__file__))
    archive = shutil.make_archive(os.path.join(tempfile.mkdtemp(prefix="carelens-pkg-"), "carelens"),
                                  "zip", root_dir=os.path.dirname(here), base_dir="carelens")
    sc.addPyFile(archive)
    _shipped.add(id(sc))
