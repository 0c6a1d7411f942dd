"""The command line publishes and validates a snapshot from two CSV files."""

import json

from tidyframe.__main__ import main

# Made-up rows for the test.
OWNERS = "Account Number,Legal Name,Owner First Name,Owner Middle Initial,Owner Last Name,Title\n1,ACME,ANA,M,ONEIL,PRESIDENT\n"
LICENSES = 'LICENSE ID,ACCOUNT NUMBER,LEGAL NAME\n10,1,"ACME ""A"""\n11,2,BETA\n'


def test_publish_then_validate(spark, tmp_path, capsys):
    (tmp_path / "owners.csv").write_text(OWNERS)
    (tmp_path / "licenses.csv").write_text(LICENSES)
    base = str(tmp_path / "out")
    argv = ["publish", "--owners", str(tmp_path / "owners.csv"), "--licenses", str(tmp_path / "licenses.csv"), "--base", base]
    assert main(argv + ["--atomic"], spark) == 0
    paths = json.loads(capsys.readouterr().out)
    assert paths["business_license_owners"].startswith(base + "/runs/")
    assert main(["validate", "--base", base], spark) == 0
    summary = json.loads(capsys.readouterr().out)
    assert summary["validated"] and len(summary["validated_datasets"]) == 5


def test_validate_fails_on_an_empty_base(spark, tmp_path, capsys):
    assert main(["validate", "--base", str(tmp_path / "nothing")], spark) == 1
    summary = json.loads(capsys.readouterr().out)
    assert summary["validated"] is False
