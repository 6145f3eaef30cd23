-- uses: response_cells
select D1C, D1N, D2C, D2N, D3C, D3N, MC, MN, NC, NN, V
from response_cells
where run_date = (select max(run_date) from api_responses)
