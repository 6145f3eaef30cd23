-- uses: response_cells
select run_date, D1C, D1N, D2C, D2N, D3C, D3N, MC, MN, NC, NN, V
from response_cells
