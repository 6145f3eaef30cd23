-- The indicator rows of each dataset's newest load.
-- uses: indicator_cells
select * from indicator_cells
qualify loaded_at = max(loaded_at) over (partition by dataset)
