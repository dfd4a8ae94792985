import pyarrow.parquet as pq
import pytest

from salescast.llm.__main__ import main
from tests.llm.support import stored


def test_help_lists_operators_and_omits_helpers(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert (
        "curriculum_mix" in help_text
        and "near_copies" in help_text
        and "read_table" not in help_text
    )


def test_output_is_written_under_the_job_name(spark, small, tmp_path):
    main(["token_length_histogram", "--input", small, "--output", str(tmp_path)])
    histogram = pq.read_table(tmp_path / "token_length_histogram")
    assert sum(histogram["n_docs"].to_pylist()) == len(stored(small))
