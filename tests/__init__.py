import sys

import pytest
from pyspark import cloudpickle

pytest.register_assert_rewrite("tests.brute_force", "tests.helpers")

# Pickle by value so that Python workers can load test-defined models regardless of the working directory.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
