"""Small synthetic test tables with a high rate of every kind of data quality issue.

The malformed dates and near-miss codes below are intentional.
"""

import math
import random
from datetime import UTC, datetime

from claimcast.sources.schemas import CITATION_FLAGS, REJECTION_GROUND_FLAGS

VALID_DATES = [
    "2015-01-10",
    "2015-01-10 00:00:00",
    "2016-02-29",
    "2018-03-11 02:30:00",
    "2019-12-31 23:59:59",
    "2020-01-01",
    "2021-06-30 01:00:00",
]
INVALID_DATES = [
    "",
    "unknown",
    "2017-02-30",
    "2017-2-3",
    "2017-02",
    " 2017-02-03",
    "2017-02-03 ",
    "2017-02-03\n",
    "2017-02-03T10:00:00",
    "2017-02-03 24:00:00",
    "2017-02-03 10:00:60",
    "2017-02-03 10:00:00.5",
    "2017-02-03 10:00:00Z",
    "0000-01-01",
    "２０１７-02-03",
]
EDGE_CASE_STRINGS = [
    "",
    " ",
    "007",
    "nan",
    "null",
    "\\N",
    "a,b",
    '"',
    '""',
    'say "no"',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "two\r\nlines\r",
    " padded ",
    "\ttab",
    "#hash",
    "Ünï",
    "ｚ",
    "𝛼",
]
_ACTION_TYPES = [
    "101",
    "102",
    "102",
    "103",
    "103",
    "112",
    "102.0",
    " 103",
    "103(a)",
    "１０３",
    "",
]
_LOAD_TIMESTAMPS = [
    datetime(2014, 11, 2, 5, 30, tzinfo=UTC),
    datetime(2014, 11, 2, 6, 30, tzinfo=UTC),
    datetime(2017, 5, 5, 3, 0, 0, 123456, tzinfo=UTC),
    datetime(2020, 12, 31, 23, 59, 59, tzinfo=UTC),
    datetime(2021, 1, 1, tzinfo=UTC),
    datetime(2022, 1, 1, tzinfo=UTC),
]


def generate_dirty_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate all five tables with nulls, duplicates, orphans, ties and a hot key in a third of the rows."""
    rng = random.Random(seed)

    def sample_nullable(values, null_rate=0.12):
        return None if rng.random() < null_rate else rng.choice(values)

    def sample_skewed_key(cardinality):
        return (
            0
            if rng.random() < 1 / 3
            else sample_nullable(range(cardinality), null_rate=0.05)
        )

    def sample_ifw_number():
        index = sample_skewed_key(260)
        return None if index is None else rng.choice("LLLLLLLl") + str(index)

    def with_duplicates(rows):
        return rows + rng.sample(rows, len(rows) // 10)

    office_actions = [
        {
            "app_id": sample_skewed_key(120),
            "ifw_number": sample_ifw_number(),
            "document_cd": sample_nullable(
                ["CTNF", "CTNF", "CTFR", "CTFR", "ctnf", "CTFR ", "C.T`X", ""], 0.2
            ),
            "mail_dt": sample_nullable(VALID_DATES * 8 + INVALID_DATES),
            "art_unit": sample_nullable([900, 1600, 1611, 2100]),
            "uspc_class": sample_nullable(["424", "042", "D14", "nan", ""]),
            "uspc_subclass": sample_nullable(EDGE_CASE_STRINGS),
            **{
                name: sample_nullable([0, 1])
                for name in (*REJECTION_GROUND_FLAGS, *CITATION_FLAGS)
            },
            "rejection_dp": sample_nullable([1]),
            "cite103_gt3": None,
            "allowed_claims": sample_nullable([0] * 12 + [1] * 4 + [2, -1]),
            "cite103_max": sample_nullable(range(6), 0.3),
            "header_missing": sample_nullable([0, 1]),
            "loaded_at": sample_nullable(_LOAD_TIMESTAMPS),
        }
        for _ in range(400)
    ]
    rejections = [
        {
            "ifw_number": sample_ifw_number(),
            "app_id": sample_skewed_key(120),
            "action_type": sample_nullable(_ACTION_TYPES),
            "claim_numbers": sample_nullable(
                ["1", "1,2,3", ",".join(map(str, range(3000)))]
            ),
            "alice_in": sample_nullable([0, 0, 1], 0.4),
            "bilski_in": sample_nullable([0, 0, 1], 0.4),
            "loaded_at": sample_nullable(_LOAD_TIMESTAMPS),
        }
        for _ in range(600)
    ]
    citations = [
        {
            "app_id": sample_skewed_key(150),
            "cited_ref": sample_nullable(EDGE_CASE_STRINGS),
            "loaded_at": sample_nullable(_LOAD_TIMESTAMPS),
        }
        for _ in range(400)
    ]

    fit_specs = [
        ("baseline", model, None) for model in ("logistic", "random_forest", "Zeta")
    ]
    fit_specs += [
        ("search", "weighted_boosting", candidate) for candidate in (0, 1, 2, 3, None)
    ]
    fit_specs += [
        ("final", "weighted_boosting", None),
        ("Final", "weighted_boosting", None),
    ]
    fit_keys = [
        (run, *spec, fold) for run in (7, 8) for spec in fit_specs for fold in (0, 1)
    ]
    model_fits = [
        {
            "fit_id": fit_id,
            **dict(zip(("run_id", "stage", "model", "candidate", "fold"), fit_key)),
            "n_estimators": sample_nullable([3, 5], 0.3),
            "max_depth": sample_nullable([2, 3]),
            "gamma": sample_nullable([0.0, 0.5], 0.5),
            "subsample": sample_nullable([0.8, 1.0]),
            "learning_rate": sample_nullable([0.1, 0.3]),
            "fit_time": sample_nullable([1.5, 2.25, 40.0], 0.3),
            "score_time": sample_nullable([0.25, 0.5], 0.3),
        }
        for fit_id, fit_key in enumerate(fit_keys)
    ]
    scores = [step / 20 for step in range(21)] + [
        0.5,
        -0.0,
        0.1 + 0.2,
        math.nan,
        -0.1,
        1.5,
        math.inf,
    ]
    fit_predictions = [
        {
            "fit_id": fit_id,
            "split": rng.choice(["test", "test", "train", "TEST"]),
            "example_id": example,
            "art_unit": sample_nullable([1600, 2100]),
            "label": sample_nullable([0, 0, 0, 1, 1, 2], 0.05),
            "score": sample_nullable(scores, 0.05),
        }
        for fit_id in range(len(fit_keys) + 2)
        for example in range(rng.choice([0, 3, 60, 60, 60, 60, 150]))
    ]
    return {
        "office_actions": with_duplicates(office_actions),
        "rejections": with_duplicates(rejections),
        "citations": [*with_duplicates(citations), {}],
        "model_fits": model_fits,
        "fit_predictions": with_duplicates(fit_predictions),
    }
