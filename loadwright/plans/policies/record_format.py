"""Text record format for exchanging policies with other offices."""

from loadwright.operators.text_records import RecordLayout

LAYOUT = RecordLayout(
    separator="=" * 37,
    banner="POLICY RECORD",
    key_label="Policy Number",
    required_labels=("Policy Number", "Company", "Policy Type"),
    start_label="Start Date",
    end_label="End Date",
)

# Matches the agreed record format line for line.
TEMPLATE = """\
=====================================
POLICY RECORD
=====================================
Policy Number: {policy_number}
Company: {company_name}
Policy Type: {policy_type}
Coverage Territory: {coverage_territory}
Broker: {broker_name}

COVERAGE DETAILS:
Start Date: {policy_start_date}
End Date: {policy_end_date}
Status: {policy_status}

FINANCIAL INFORMATION:
Gross Written Premium: {gross_written_premium:$,.2f}
Net Written Premium: {net_written_premium:$,.2f}
Deductible: {deductible_amount:$,.2f}

ADDITIONAL DETAILS:
Coverage Limits: {coverage_limits}

PROCESSING METADATA:
Created: {created_date}
Last Updated: {updated_date}
Extracted: {extracted_at}
====================================="""
