-- uses: winning_revisions
select * from winning_revisions where Populacao is not null
