"""Account management and request authorization for the stock service. Query results exclude password hashes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.text import first_matching_label
from tillstar.operators.checks import is_too_long
from tillstar.operators.joins import lookup_join
from tillstar.sinks.warehouse import Warehouse
from tillstar.specs import ACCOUNTS
from tillstar.storage import materialize


def with_account_status(df: DataFrame, accounts_df: DataFrame) -> DataFrame:
    """Add the account status for each row's username, plus full_name and email for active accounts.

    The status is `unknown` if no account matches, `invalid` if `disabled` is null, otherwise `inactive` or `active`.
    """
    disabled = F.col("disabled")
    status = first_matching_label(
        {"invalid": disabled.isNull(), "inactive": disabled}, "active"
    )
    contact_columns = [
        F.when(~disabled, F.col(name)).alias(name) for name in ("full_name", "email")
    ]
    profiles_df = accounts_df.select(
        "username", status.alias("status"), *contact_columns
    )
    return lookup_join(df, profiles_df, ["username"]).fillna({"status": "unknown"})


def authorize(requests_df: DataFrame, accounts_df: DataFrame) -> DataFrame:
    """Add `status` and `allowed` to each request, plus full_name and email for allowed requests.

    Token errors (`no_token`, `expired`) take precedence over the status from `with_account_status`.
    """
    expires_at = F.col("token_expires_at")
    token_errors = {
        "no_token": F.col("username").isNull() | expires_at.isNull(),
        "expired": expires_at < F.col("received_at"),
    }
    status_df = with_account_status(requests_df, accounts_df).withColumn(
        "status", first_matching_label(token_errors, F.col("status"))
    )
    is_allowed = F.col("status") == "active"
    contact_columns = [
        F.when(is_allowed, F.col(name)).alias(name) for name in ("full_name", "email")
    ]
    return status_df.select(
        *requests_df.columns, "status", is_allowed.alias("allowed"), *contact_columns
    )


def validate_new_accounts(entries_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Add the outcome each entry would have if entries were inserted sequentially in entry_id order.

    Rejected entries do not reserve a username, so the first valid entry gets it unless it already exists.
    """
    validation_errors = {
        "missing_username": F.col("username").isNull(),
        "missing_hash": F.col("hashed_password").isNull(),
        "too_long": is_too_long(ACCOUNTS.max_lengths),
    }
    valid_entries_df = entries_df.filter(
        first_matching_label(validation_errors).isNull()
    ).select("username", "entry_id")
    inserts_df = (
        valid_entries_df.groupBy("username")
        .agg(F.min("entry_id").alias("winner"))
        .join(existing_df.select("username"), "username", "left_anti")
    )
    outcome = first_matching_label(
        {**validation_errors, "inserted": F.col("entry_id") == F.col("winner")}, "taken"
    )
    return lookup_join(entries_df, inserts_df, ["username"]).select(
        *entries_df.columns, outcome.alias("outcome")
    )


def load_accounts(
    entries_df: DataFrame, existing_df: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Recreate the account table from the existing accounts and the accepted entries.

    Returns the entry_id, username and outcome of every entry. `existing_df` may be the warehouse's own table.
    """
    combined_df = validate_new_accounts(entries_df, existing_df).unionByName(
        existing_df, allowMissingColumns=True
    )
    combined_df = materialize(combined_df, "accounts")
    is_entry = F.col("outcome").isNotNull()
    warehouse.recreate(
        [(ACCOUNTS, combined_df.filter(~is_entry | (F.col("outcome") == "inserted")))]
    )
    return combined_df.filter(is_entry).select("entry_id", "username", "outcome")
