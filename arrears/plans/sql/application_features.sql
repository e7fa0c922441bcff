WITH applications AS ${core_application_columns}
SELECT * FROM ${derived_columns}
