import pytest

from paddock.llm.stages import (
    apply_quality_rules,
    drop_repeated_lines,
    pack_sequences,
    resume_stages,
)
from tests.llm.made_up import TextGenerator, write_tables


def cut_off(spark, docs, sf_dir):
    return docs.filter("assert_true(doc_id < 0, 'cut off') IS NULL")


def never(spark, docs, sf_dir):
    pytest.fail("a finished stage ran again")


def test_resumes_after_last_completed_stage(spark, tmp_path):
    page, other_page = ("\n".join(TextGenerator(seed).lines(12)) for seed in (1, 2))
    data_dir = write_tables(
        tmp_path, [(1, page), (2, page), (3, other_page), (4, "too short")]
    )
    checkpoint_dir = str(tmp_path / "stages")
    with pytest.raises(Exception, match="cut off"):
        resume_stages(
            spark,
            data_dir,
            [("quality", apply_quality_rules), ("lines", cut_off)],
            checkpoint_dir,
        )

    stages = [
        ("quality", never),
        ("lines", drop_repeated_lines),
        ("packing", pack_sequences),
    ]
    pieces = sorted(resume_stages(spark, data_dir, stages, checkpoint_dir).collect())
    assert {piece.doc_id for piece in pieces} == {1, 3}
    assert (
        sorted(
            resume_stages(
                spark, data_dir, [(name, never) for name, _ in stages], checkpoint_dir
            ).collect()
        )
        == pieces
    )

    with pytest.raises(ValueError, match="other stages"):
        resume_stages(
            spark,
            data_dir,
            [("stricter", apply_quality_rules), ("lines", never)],
            checkpoint_dir,
        )
