-- dictionary_column_types: the Spark type of each data dictionary label.
-- Stated over the raw tables, registered as views under their names (DuckDB).
SELECT field_id, table_name, column_name, ordinal, type_label,
  CASE WHEN starts_with(upper(trim(type_label)), 'VARCHAR') OR starts_with(upper(trim(type_label)), 'VARHCAR') THEN 'string'
       WHEN regexp_full_match(replace(upper(trim(type_label)), ' ', ''), 'DECIMAL\([0-9]+,[0-9]+\)')
         THEN 'decimal(' || CAST(regexp_extract(replace(upper(trim(type_label)), ' ', ''), 'DECIMAL\(([0-9]+),([0-9]+)\)', 1) AS INTEGER) || ','
              || CAST(regexp_extract(replace(upper(trim(type_label)), ' ', ''), 'DECIMAL\(([0-9]+),([0-9]+)\)', 2) AS INTEGER) || ')'
       WHEN upper(trim(type_label)) IN ('DATE', 'DATE8') THEN 'date'
       WHEN upper(trim(type_label)) = 'DATETIME' THEN 'timestamp_ntz'
       WHEN upper(trim(type_label)) = 'INTEGER' THEN 'bigint'
       WHEN regexp_full_match(upper(trim(type_label)), 'INTEGER[0-9]+') AND CAST(substr(upper(trim(type_label)), 8) AS INTEGER) <= 18 THEN 'bigint'
       WHEN regexp_full_match(upper(trim(type_label)), 'INTEGER[0-9]+') THEN 'decimal(' || CAST(substr(upper(trim(type_label)), 8) AS INTEGER) || ',0)'
       ELSE 'string' END AS spark_type
FROM data_dictionary
