"""Every document operator gives an empty result for an empty table."""

import pytest

from skymart.llm import boilerplate, jobs, language, near_copies, packing, personal, repeats, secrets

OPERATORS = {
    "language": lambda docs: language.identify(docs, language.fit(docs)),
    "boilerplate": boilerplate.drop_boilerplate,
    "near_copies": near_copies.near_copies,
    "repeats": repeats.drop_repeats,
    "personal": personal.find_personal,
    "secrets": secrets.find_secrets,
    "packing": lambda docs: packing.pack_documents(docs, jobs.byte_ranks(), jobs.END_OF_DOCUMENT),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table(spark, name):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert OPERATORS[name](docs).collect() == []
