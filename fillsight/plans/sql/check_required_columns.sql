SELECT CAST(NULL AS VARCHAR) AS table_name, CAST(NULL AS VARCHAR) AS check_name, CAST(NULL AS VARCHAR) AS column_name, CAST(NULL AS BIGINT) AS violations, CAST(NULL AS VARCHAR) AS message WHERE false
