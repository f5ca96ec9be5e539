"""Asking a language model many questions without losing finished replies.

Calls fail and runs get stopped. Replies are therefore stored as tasks finish them,
failed calls are repeated one prompt at a time, and a later run asks only what has
no stored reply yet.
"""

from __future__ import annotations

import json
import time
from collections.abc import Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens import ship_to_executors
from carelens.operators.generation import Backend, BackendFactory

STORED = "prompt_id string, reply string, error string, asked_at timestamp"


def ask(client: Backend, prompts: list[str], params: dict, attempts: int, wait: float) -> list[tuple[str | None, str | None]]:
    """A reply or an error for every prompt.

    If a call with several prompts fails, each is asked alone, up to ``attempts`` times with growing
    pauses, so that one bad prompt costs no other its reply. A missing reply counts as a failed call.
    """
    failure = "no reply"
    for attempt in range(1 if len(prompts) > 1 else attempts):
        if attempt:
            time.sleep(wait * 2 ** (attempt - 1))
        try:
            replies = list(client.generate(prompts, params))
            if len(replies) != len(prompts):
                raise ValueError(f"{len(replies)} replies to {len(prompts)} prompts")
        except Exception as err:  # Whatever a client raises, the other prompts go on.
            failure = f"{type(err).__name__}: {err}"
            continue
        if len(prompts) > 1:
            return [(reply, None) if reply is not None else ask(client, [prompt], params, attempts, wait)[0]
                    for prompt, reply in zip(prompts, replies, strict=True)]
        if replies[0] is not None:
            return [(replies[0], None)]
        failure = "no reply"
    if len(prompts) > 1:
        return [ask(client, [prompt], params, attempts, wait)[0] for prompt in prompts]
    return [(None, failure)]


def stored_replies(questions: DataFrame, path: str) -> DataFrame:
    """The reply stored for each prompt, else the error of its last call, as ``prompt_id, reply, error``."""
    spark = questions.sparkSession
    try:
        rows = spark.read.schema(STORED).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = spark.createDataFrame([], STORED)
    # A task that Spark ran twice may have stored two replies; all readers take the same one.
    return rows.groupBy("prompt_id").agg(F.min_by("reply", F.when(F.col("reply").isNotNull(), F.struct("asked_at", "reply"))).alias("reply"),
                                         F.max_by("error", "asked_at").alias("error")).withColumn(
        "error", F.when(F.col("reply").isNull(), F.col("error")))


def answer(questions: DataFrame, backend: BackendFactory, path: str, *, attempts: int = 3, wait: float = 1.0,
           batch: int = 16, task_prompts: int = 256) -> DataFrame:
    """Add ``reply`` and ``error`` to each row of ``questions``, which has a ``prompt`` and its ``params`` as JSON.

    Replies are kept at ``path`` under a hash of prompt and parameters, so an unchanged prompt is never asked
    twice, whichever run or row it comes from. Null prompts are not sent and get neither reply nor error.

    A task asks about ``task_prompts`` prompts, ``batch`` in a call, and its replies are stored as soon as it
    ends, even if the run is stopped later. Prompts that still fail after ``attempts`` calls get an error, and are
    asked again by the next run.
    """
    ship_to_executors(questions.sparkSession)
    questions = questions.withColumn("prompt_id", F.sha2(F.concat_ws("\n", "params", "prompt"), 256))
    done = stored_replies(questions, path).where("reply is not null").select("prompt_id")
    open_ones = (questions.where("prompt is not null").join(done, "prompt_id", "left_anti")
                 .groupBy("prompt_id", "params", "prompt").agg(F.lit(1)).select("prompt_id", "params", "prompt"))

    def call(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = backend()
        for frame in frames:
            for params, group in frame.groupby("params"):
                for start in range(0, len(group), batch):
                    part = group.iloc[start:start + batch]
                    replies, errors = zip(*ask(client, part["prompt"].tolist(), json.loads(params), attempts, wait), strict=True)
                    yield pd.DataFrame({"prompt_id": part["prompt_id"].to_numpy(), "reply": replies, "error": errors,
                                        "asked_at": pd.Timestamp.now("UTC")})

    count = open_ones.count()
    if count:
        tasks = open_ones.repartition(-(-count // task_prompts), "prompt_id")
        # This committer publishes a task's file when the task ends, not when all do.
        tasks.mapInPandas(call, STORED).write.mode("append").option(
            "mapreduce.fileoutputcommitter.algorithm.version", "2").parquet(path)
    return questions.join(stored_replies(questions, path), "prompt_id", "left").drop("prompt_id")
