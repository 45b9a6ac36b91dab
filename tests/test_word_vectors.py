import numpy as np
import pytest
from emberkit.sources.vector_files import read_word_vectors
from tests.support import text_of


@pytest.mark.parametrize(
    "text, complaint",
    [
        ("2 2\na 1 2\nb 1 2 3\n", "line 3 .* has 3 values, not 2"),
        ("a 1 2\n", "does not start"),
    ],
)
def test_rejects_malformed_vector_files(spark, tmp_path, text, complaint):
    # These malformed files are synthetic test data.
    (tmp_path / "vectors.txt").write_text(text)
    with pytest.raises(ValueError, match=complaint):
        read_word_vectors(spark, f"{tmp_path}/vectors.txt")
