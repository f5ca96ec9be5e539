"""Language-model columns: prompts from notes and labs, typed answers from a backend.

A *backend* is any object with ``generate(prompts, params) -> replies``
taking a list of prompt strings and a parameter dict (temperature, token
limit) and returning one reply string, or None, per prompt. A factory for it
is shipped to the Python workers, which call it once per Arrow batch, so a
network client is built once per task rather than per row. Replies are
parsed on the JVM side: ``true``/``false`` to boolean, a decimal number to
double, text as is; anything else becomes null with status ``unparsed``.

Because Spark may re-run a task, callers should store the generated table
(see ``sources.sinks.replace_table``) before using it more than once.

Notes leave the cluster only if the supplied backend sends them somewhere.
``LabRuleBackend`` is an offline stand-in that answers from the labs quoted
in the prompt; it is for dry runs of the plumbing, not a language model.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelens import ship_to_executors
from carelens.functions.columns import render_prompt, safe_double

# Prompt texts, in the order their parts are concatenated with notes and raw lab text.
BOOL_PROMPT = ("Based on these notes and labs, does this patient need ICU? "
               "Answer true or false. Notes: ", " Labs: WBC=", ", Hemoglobin=", ", Creatinine=")
DOUBLE_PROMPT = ("Predict ICU-risk score 0.0-1.0. Notes: ", ". Labs: WBC=", ", Creatinine=")
TEXT_PROMPT = ("Summarize patient notes and recommend next steps. Notes: ", ". Labs: WBC=",
               ", Hemoglobin=", ", Creatinine=")

# Model parameters of the three calls.
BOOL_PARAMS = {"temperature": 0.0}
DOUBLE_PARAMS = {"temperature": 0.0}
TEXT_PARAMS = {"temperature": 0.2, "max_output_tokens": 256}

# What each question is stored as, its prompt and its parameters.
QUESTIONS = (("needs_icu_bool", "prompt_bool", BOOL_PARAMS), ("ai_icu_risk_score", "prompt_double", DOUBLE_PARAMS),
             ("clinical_summary", "prompt_text", TEXT_PARAMS))


class Backend(Protocol):
    def generate(self, prompts: Sequence[str], params: dict) -> Sequence[str | None]: ...


BackendFactory = Callable[[], Backend]


def assessment_prompts(notes: DataFrame, labs_text: DataFrame, note_col: str = "note",
                       keep: Sequence[str] = ("patient_id",)) -> DataFrame:
    """The three prompts per row of ``notes`` from its note and the labs as stored (untrimmed text).

    Any missing part, including a missing features row, makes a prompt null.
    ``keep`` names the columns of ``notes`` that stay beside the prompts.
    """
    labs = labs_text.select("patient_id", F.struct("WBC", "Hemoglobin", "Creatinine").alias("_labs"))
    j = notes.join(labs, "patient_id", "left")
    n, w, h, c = (F.col(x).cast("string") for x in (note_col, "_labs.WBC", "_labs.Hemoglobin", "_labs.Creatinine"))
    b, d, t = BOOL_PROMPT, DOUBLE_PROMPT, TEXT_PROMPT
    return j.select(
        *keep,
        render_prompt([b[0], n, b[1], w, b[2], h, b[3], c]).alias("prompt_bool"),
        render_prompt([d[0], n, d[1], w, d[2], c]).alias("prompt_double"),
        render_prompt([t[0], n, t[1], w, t[2], h, t[3], c]).alias("prompt_text"),
    )


def generate(df: DataFrame, prompt_col: str, backend: BackendFactory, params: dict,
             out: str = "reply") -> DataFrame:
    """Add the backend's raw reply for every non-null prompt, batch by batch."""
    ship_to_executors(df.sparkSession)
    schema = T.StructType([*df.schema.fields, T.StructField(out, T.StringType())])
    cols = df.columns

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = backend()
        for pdf in batches:
            prompts = pdf[prompt_col]
            todo = prompts.notna()
            replies = pd.Series([None] * len(pdf), index=pdf.index, dtype=object)
            if todo.any():
                replies[todo] = list(client.generate(prompts[todo].tolist(), params))
            yield pdf.assign(**{out: replies})[cols + [out]]

    return df.mapInPandas(call, schema)


def as_bool(reply: str = "reply"):
    word = F.lower(F.regexp_replace(F.col(reply), r"[^A-Za-z]", ""))
    return F.when(word == "true", F.lit(True)).when(word == "false", F.lit(False))


def as_double(reply: str = "reply"):
    return safe_double(F.col(reply))


def status(parsed, reply: str = "reply"):
    return (F.when(F.col(reply).isNull(), F.lit("no_reply"))
            .when(parsed.isNull(), F.lit("unparsed")).otherwise(F.lit("ok")))


class LabRuleBackend:
    """Offline stand-in: answers from the WBC and creatinine quoted in a prompt.

    "Needs ICU" when WBC > 12 or creatinine > 2; the risk is the larger of
    WBC/24 and creatinine/4; the summary restates the labs. Deterministic,
    so it also documents how parsing behaves.
    """

    _LAB = re.compile(r"(WBC|Creatinine|Hemoglobin)=\s*([+-]?\d+(?:\.\d+)?)")

    def generate(self, prompts, params):
        out = []
        for p in prompts:
            labs = {k: float(v) for k, v in self._LAB.findall(p)}
            w, c = labs.get("WBC"), labs.get("Creatinine")
            if p.startswith(BOOL_PROMPT[0]):
                out.append("true" if (w or 0) > 12 or (c or 0) > 2 else "false")
            elif p.startswith(DOUBLE_PROMPT[0]):
                out.append(f"{max((w or 0) / 24.0, (c or 0) / 4.0):.4f}")
            else:
                shown = ", ".join(f"{k} {v:g}" for k, v in sorted(labs.items()))
                out.append(f"Labs on record: {shown or 'none'}. Review against the notes.")
        return out


def lab_rule_backend() -> Backend:
    return LabRuleBackend()
