"""Schema definitions for job input tables."""

SCHEMAS = {
    "employee_hierarchy": "employee_id bigint, first_name string, last_name string, salary int",
    "employee_upn": "manager_id bigint, employee_id bigint, manager_email string",
    "employee_profiles": """
        employee_id bigint, secret_scope string, division string, job_level int,
        hired_at timestamp, national_id string, bank_account string, birth_date date,
        bonus decimal(12,2), work_share double, union_member boolean,
        home_address struct<street: string, city: string, postcode: string>,
        phones array<string>, hr_note string
    """,
    "employee_changes": """
        change_id bigint, employee_id bigint, change_type string, first_name string,
        last_name string, salary int, manager_id bigint, manager_email string,
        changed_at timestamp, published_at timestamp
    """,
    "staged_lines": "file_name string, line_no bigint, line_text string",
    "key_vault": """
        id bigint, created_date date, created_time timestamp, last_modified_time timestamp,
        created_by string, managed_by string, key_name string, key_version int,
        key_enabled boolean, key_type string, key string
    """,
    "scope_secrets": """
        put_id bigint, secret_scope string, secret_key string, string_value string,
        kek_name string, kek_version int, put_time timestamp
    """,
    "scope_acls": """
        acl_id bigint, secret_scope string, principal string, permission string,
        put_time timestamp, put_by string
    """,
    "group_members": "group_name string, member_name string",
    "payroll_archive": """
        record_id bigint, employee_id bigint, manager_id bigint, manager_email string,
        secret_scope string, pay_date date, written_at timestamp,
        salary string, pay_grade string, bank_account string, pay_note string
    """,
    "access_log": """
        log_id bigint, principal string, action_name string, employee_id bigint,
        secret_scope string, sql_text string, logged_at timestamp, received_at timestamp
    """,
}

# Columns of payroll_archive that should be encrypted at rest.
PROTECTED_COLUMNS = ("salary", "pay_grade", "bank_account", "pay_note")
