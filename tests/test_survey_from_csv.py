import pyarrow.parquet as pq
import pytest

from stopwise.plans import profiling
from stopwise.plans.inputs import read_survey
from tests.support import assert_rows_equal


@pytest.mark.parametrize(
    "place", ["survey_stops.csv", "wave.csv", "survey_stops.csv/part.csv"]
)
def test_read_survey_accepts_csv_file_or_directory(spark, tmp_path, place):
    (tmp_path / place).parent.mkdir(exist_ok=True)
    (tmp_path / place).write_text('id,x,note\n1,1e3,"two\nlines"\n2,NA,"NA"\n')
    for input_path in (tmp_path, tmp_path / place):
        assert_rows_equal(
            read_survey(spark, str(input_path)),
            [(1, 1000, "two\nlines"), (2, None, None)],
        )


def test_missing_survey_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="survey_stops not found"):
        profiling.table_shape(spark, str(tmp_path / "absent.csv"))
