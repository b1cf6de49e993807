"""Test that operators return the same result when shuffle output is lost during execution."""

import random

import pytest

from peerlake.llm.line_runs import remove_repeated_runs
from peerlake.llm.repeated_units import remove_repeated_units
from peerlake.llm.simhash import drop_near_duplicates
from tests.llm.support import make_corpus, random_text
from tests.support import collect_dict

RNG = random.Random(20)
TEXTS = ["\n".join(random_text(RNG, 30) for _ in range(3)) for _ in range(20)]


@pytest.mark.parametrize(
    "operator", [remove_repeated_runs, remove_repeated_units, drop_near_duplicates]
)
def test_dedup_keeps_first_occurrence_after_shuffle_loss(
    spark, many_tasks, lost_shuffles, operator
):
    deduplicated = operator(make_corpus(spark, enumerate(TEXTS * 3))).filter(
        "text != ''"
    )
    assert collect_dict(deduplicated, "doc_id", "text") == dict(enumerate(TEXTS))
    assert len(lost_shuffles) >= 5
