-- The revision that counts for each territory and year, be it a delete.
-- uses: valid_revisions
select * from valid_revisions
qualify row_number() over (
    partition by Cod_UF, Ano order by published_at desc, revision_id desc
) = 1
