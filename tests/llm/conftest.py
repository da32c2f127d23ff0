"""Fixtures for edge-case documents and for forcing large-input plans on small inputs."""

import pytest

from talentlens.llm import tiles
from talentlens.llm.tokenizing import read_definition
from tests.llm import samples


@pytest.fixture(scope="session")
def odd_docs(spark, tmp_path_factory):
    """Return multi-file edge-case documents with columns that collide with operator internals."""
    path = str(tmp_path_factory.mktemp("odd") / "documents.parquet")
    samples.with_colliding_columns(
        samples.documents(spark, samples.EDGE_CASE_DOCS)
    ).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture
def no_docs(spark):
    return samples.documents(spark, [])


@pytest.fixture(scope="session")
def byte_tokenizer():
    return read_definition("byte_bpe_50k.json")


@pytest.fixture
def tiny_tiles(monkeypatch):
    monkeypatch.setattr(tiles, "_BLOCK_MEMBERS", 8)
    monkeypatch.setattr(tiles, "_PILOTS", 2)
