-- needs: spender_deviation, keyed_entries
WITH largest AS (
    SELECT
        *,
        sum(net_amount) OVER (PARTITION BY spender_id) AS entry_spend,
        row_number() OVER (PARTITION BY spender_id ORDER BY net_amount DESC, entry_hash, file_year) AS entry_position
    FROM keyed_entries
    WHERE is_ranked
),
published AS (
    SELECT DISTINCT
        entry_hash,
        net_amount AS raw_net_amount,
        nullif(document_id, '') AS raw_document_id,
        nullif(document_url, '') AS raw_document_url
    FROM hashed_lines
)
SELECT
    spender_id,
    entry_position,
    deviation_sum,
    spend AS mart_spend,
    entry_spend,
    spend = entry_spend AS reconciles,
    entry_hash,
    net_amount,
    file_year,
    published.* EXCLUDE (entry_hash)
FROM largest JOIN spender_deviation USING (spender_id) JOIN published USING (entry_hash)
WHERE deviation_rank <= 15 AND entry_position <= 5
