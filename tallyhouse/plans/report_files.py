"""Export and import the trial balance as a CSV file."""

from tallyhouse.audit.log import NO_DATA
from tallyhouse.schemas import REPORT, REPORT_COPY
from tallyhouse.sources.csv_files import export_file, read_csv
from tallyhouse.sources.filesystem import Location
from tallyhouse.sources.warehouse import Warehouse


def default_report_path(warehouse: Warehouse) -> str:
    return f"{warehouse.root}/exports/form_101.csv"


def export_report(warehouse: Warehouse, path: str) -> int:
    """Write all stored periods to one semicolon-delimited file. An empty report leaves any existing file unchanged."""
    with warehouse.audit.run("form_101_export", f"Export to {path}") as run:
        row_count = export_file(warehouse.read(REPORT), path)
        run.wrote(row_count)
        if not row_count:
            run.status = NO_DATA
    return row_count


def import_report(
    warehouse: Warehouse, path: str, *, replace_periods: bool = False
) -> None:
    """Append a report file to the copy table, matching columns by name. Reimporting a file duplicates its rows.

    With ``replace_periods``, overwrite the partitions for the file's periods instead, making the import idempotent.
    """
    with warehouse.audit.run(REPORT_COPY.name, f"Import from {path}") as run:
        warehouse.declare(REPORT_COPY)
        if not Location(warehouse.spark, path).exists():
            run.status = NO_DATA
            return
        header = [name.lower() for name in read_csv(warehouse.spark, path).columns]
        if sorted(header) != sorted(REPORT.columns):
            raise ValueError(f"the header of {path} does not name the report's columns")
        types = {field.name: field.type for field in REPORT.fields}
        schema = ", ".join(f"{name} {types[name]}" for name in header)
        report = read_csv(warehouse.spark, path, schema=schema, quoted_line_breaks=True)
        write = warehouse.replace_partitions if replace_periods else warehouse.append
        run.wrote(write(REPORT_COPY, report))
