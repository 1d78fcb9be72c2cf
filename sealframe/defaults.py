"""Default scope, key and principal names used by the jobs."""

SCOPE = "piiscope"
KEK_NAME = "piikeyname"
GRANTEE = "payroll_managers"
READER = "payroll.desk@corp.example"
KEY_ADMINISTRATORS = "key_admins"
