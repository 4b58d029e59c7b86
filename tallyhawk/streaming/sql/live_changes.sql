-- Each changed entry's newest change in the lake's columns, unless its spender or category is unknown.
-- needs: wide_images
SELECT * EXCLUDE (change_seq)
FROM wide_images
WHERE change_seq IN (SELECT max(change_seq) FROM entry_changes GROUP BY entry_id)
