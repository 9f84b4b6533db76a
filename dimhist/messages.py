"""Merge status message templates. Monitoring may match on their exact wording."""

SUCCESS = "SCD Type 2 merge completed for target table: {target}"
FAILURE = "Error during SCD Type 2 merge for target table {target}: {reason}"
