SELECT unnest(['parquet', 'csv', 'json']) AS file_format, * FROM ({{_ledger}})
