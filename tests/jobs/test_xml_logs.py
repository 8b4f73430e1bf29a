"""Tests for XML log conversion, using a synthetic document."""

from lanewise import schemas
from lanewise.jobs.preparation import write_observations
from lanewise.jobs.xml_logs import convert_logs, read_xml_log
from tests.compare import assert_same_rows
from tests.settings import session_settings

EDGE_CASE_TIMESTEPS = """
    <timestep time="0.00"/>
    <timestep
        time='1.00'>
        <vehicle id=" a/&gt;&amp;é&#10;" CO2="2.5" unknown="x"/>
        <vehicle id="" eclass='say "hi" >'></vehicle>
    </timestep>"""


def test_xml_log_is_parsed_across_splits_and_converted_to_observations(spark, tmp_path):
    timesteps = "".join(
        f'<timestep time="{n}"><vehicle id="v" CO2="{n}"/></timestep>'
        for n in range(2, 300)
    )
    log_path = tmp_path / "log.xml"
    log_path.write_text(
        f'<?xml version="1.0"?>\n<log a="b">{EDGE_CASE_TIMESTEPS}{timesteps}</log>\n',
        encoding="utf-8",
    )
    expected = [
        (0.0, None, None, None),
        (1.0, " a/>&é\n", 2.5, None),
        (1.0, "", None, 'say "hi" >'),
    ]
    expected += [(float(n), "v", float(n), None) for n in range(2, 300)]
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        df = read_xml_log(spark, str(log_path), schemas.EMISSION)
        assert_same_rows(
            df.select("timestep_time", "vehicle_id", "vehicle_co2", "vehicle_eclass"),
            expected,
        )

    convert_logs(spark, str(log_path), str(log_path), str(tmp_path))
    assert (
        write_observations(
            spark, f"{tmp_path}/motion", f"{tmp_path}/emission", str(tmp_path)
        ).count()
        == 300
    )
