"""All mentions of a person get one surrogate. Names and numbers are made up for the tests."""

import re

import pytest

from fraudlens.llm.surrogates import replace_personal_data

TEXTS = {
    1: "Mr. Jon Doe came. Jon Doe left. Mr. Doe stayed. Doesn't Doe's dog Doerun?",
    2: "Call +1 555-123-4567 or 555-123-4567 now.",
    3: "Mrs Ann Lee and Mr Tom Lee met Lee; Ann Lee won. Tommy did not.",
    4: "Jon Doe has no title here.",
    5: None,
}


def test_mentions_share_a_surrogate(spark):
    docs = spark.createDataFrame(list(TEXTS.items()), "doc_id bigint, text string")
    out = {r.doc_id: r.text for r in replace_personal_data(docs, "key of the test").collect()}
    given, family = re.match(r"Mr\. (\w+) (\w+) came", out[1]).groups()
    assert {given, family}.isdisjoint({"Jon", "Doe"})
    assert out[1] == f"Mr. {given} {family} came. {given} {family} left. Mr. {family} stayed. Doesn't {family}'s dog Doerun?"
    country, long, short = re.match(r"Call (\+1 )([\d-]+) or ([\d-]+) now", out[2]).groups()
    assert long == short != "555-123-4567" and re.fullmatch(r"\d{3}-\d{3}-\d{4}", long)
    ann, lee, tom = re.match(r"Mrs (\w+) (\w+) and Mr (\w+) \2 met \2; \1 \2 won\. Tommy did not\.", out[3]).groups()
    assert len({ann, tom, lee, "Ann", "Tom", "Lee"}) == 6
    assert out[4] == TEXTS[4] and out[5] is None
    with pytest.raises(ValueError, match="secret key"):
        replace_personal_data(docs, "")
