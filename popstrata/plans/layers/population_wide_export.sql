-- uses: estimates
select
    Cod_UF, nullif(territory_name, '') as territory_name,
    max(Populacao) filter (Ano = '2001') as y2001,
    max(Populacao) filter (Ano = '2002') as y2002,
    max(Populacao) filter (Ano = '2003') as y2003,
    max(Populacao) filter (Ano = '2004') as y2004,
    max(Populacao) filter (Ano = '2005') as y2005,
    max(Populacao) filter (Ano = '2006') as y2006,
    max(Populacao) filter (Ano = '2007') as y2007,
    max(Populacao) filter (Ano = '2008') as y2008,
    max(Populacao) filter (Ano = '2009') as y2009,
    max(Populacao) filter (Ano = '2010') as y2010,
    max(Populacao) filter (Ano = '2011') as y2011,
    max(Populacao) filter (Ano = '2012') as y2012,
    max(Populacao) filter (Ano = '2013') as y2013,
    max(Populacao) filter (Ano = '2014') as y2014,
    max(Populacao) filter (Ano = '2015') as y2015,
    max(Populacao) filter (Ano = '2016') as y2016,
    max(Populacao) filter (Ano = '2017') as y2017,
    max(Populacao) filter (Ano = '2018') as y2018,
    max(Populacao) filter (Ano = '2019') as y2019,
    max(Populacao) filter (Ano = '2020') as y2020,
    max(Populacao) filter (Ano = '2021') as y2021,
    max(Populacao) filter (Ano = '2022') as y2022,
    max(Populacao) filter (Ano = '2023') as y2023,
    max(Populacao) filter (Ano = '2024') as y2024
from estimates
left join territories on territory_code = Cod_UF
where Cod_UF <> '' and Ano between '2001' and '2024'
group by all
