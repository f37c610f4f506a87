import pytest

from phrasecast import cli
from phrasecast.scaling.scratch import scratch_scope
from phrasecast.session import build_session
from tests.odd_dataset import write_edge_case_dataset
from tests.support import LARGE_INPUT_CONF, sample_dir


@pytest.fixture(scope="session")
def spark_session(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            # Fast JIT compilation and small memory pages speed up the thousands of tiny test jobs.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.buffer.pageSize": "1m",
            "spark.driver.memory": "3g",
            "spark.default.parallelism": "3",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a large, fractional-hour UTC offset to expose any time zone dependence.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def spark(spark_session):
    with scratch_scope(spark_session):
        yield spark_session


@pytest.fixture
def configure(spark):
    """Override session config for the duration of the test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    configure(LARGE_INPUT_CONF)


@pytest.fixture(params=["small", "large"])
def at_both_scales(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_edge_case_dataset(tmp_path_factory.mktemp("odd"))


@pytest.fixture(params=["sample", "odd"])
def data_dir(request):
    """Provide the sample dataset (default config) and the edge-case dataset (large-input config)."""
    if request.param == "sample":
        return sample_dir()
    request.getfixturevalue("as_if_large")
    return request.getfixturevalue("odd_dir")


@pytest.fixture
def command(spark, capsys):
    def run_cli(*args):
        cli.run(spark, cli.build_parser().parse_args([str(arg) for arg in args]))
        return capsys.readouterr().out

    return run_cli
