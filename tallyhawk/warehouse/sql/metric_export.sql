-- needs: metric_totals
SELECT view_name, unnest(['parquet', 'csv']) AS file_format, row_count, spend_total FROM metric_totals
