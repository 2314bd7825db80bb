"""Words in the names of sites that a text corpus should leave out, and of ordinary ones.

One group for each language, without accents, as in host names.
"""

UNWANTED = """
casino casinos poker roulette blackjack baccarat jackpot jackpots slot slots bet bets betting bettor bookie bookmaker
bookmakers gamble gambling gambler wager wagers lottery lotto bingo sportsbook odds punter craps stakes freespins spins
porn porno porns pornstar xxx sex sexy sexual nude nudes naked erotic erotica escort escorts fetish milf hentai
webcam webcams camgirl camgirls stripper striptease hardcore hookup hookups horny adult adults lesbians orgy bdsm
pill pills viagra cialis levitra kamagra tramadol xanax valium oxycodone steroids anabolic pharmacy painkillers
slimming weightloss botox enlargement potency aphrodisiac meds rx
spam spammer spammy backlink backlinks linkbuilding clickbait followers likes subscribers bots traffic autosurf
ad ads adserver adserving adserv adclick advert adverts adtech popunder popunders popup popups tracker trackers
tracking pixel pixels beacon retargeting affiliate affiliates doubleclick telemetry clicks impressions
payday loan loans cashadvance quickcash forex bitcoin crypto airdrop giveaway giveaways jackpotcity getrich millionaire
prize prizes winner winners win lucky sweepstakes ponzi pyramid
replica replicas counterfeit knockoff fake fakes warez crack cracked cracks keygen keygens serials torrent torrents
nulled pirated phishing malware ransomware botnet carding hacked,

gluecksspiel gluecksspiele spielbank spielautomaten spielautomat wetten sportwetten wettanbieter wettbonus wettquoten
gewinnspiel gewinnspiele freispiele einzahlungsbonus nackt nackte erotik sexkontakte huren bordell seitensprung
potenzmittel potenzpillen schlankheitspillen abnehmpillen rezeptfrei sofortkredit blitzkredit kredite schufafrei
werbung werbebanner raubkopie faelschung,

paristurf parier pariez jeuxargent tombola loterie gagnant gagnez bookmakeur sexe nue nues
rencontrecoquine coquine coquines libertin escortes pilules minceur amaigrissant ordonnance creditrapide rachatcredit
publicite regiepub contrefacon contrefacons telechargementillegal,

apuesta apuestas apostar tragamonedas tragaperras ruleta loteria quiniela bingos premios sorteos desnudas desnuda
putas prostitutas follar sexo eroticas erotico contactossexo pastillas adelgazar farmacia sinreceta prestamos
prestamo dinerofacil publicidad anuncios replicas falsificaciones pirata,

scommesse scommessa scommettere slotmachine gratta vincite giocodazzardo bonuscasino sesso nuda nude troie
incontrihot erotici pillole dimagranti senzaricetta prestiti prestito soldifacili pubblicita contraffatti,

aposta apostas apostador cassino cassinos roleta loterias premiadas nua nuas acompanhantes pornografia
putaria comprimidos emagrecer semreceita emprestimo emprestimos dinheirofacil propaganda falsificados,

gokken gokkast gokkasten gokkasino weddenschap weddenschappen loterij naakt naakte seks seksdate geile afslankpillen
erectiepillen snelgeld minilening reclame namaak,

zaklady bukmacher bukmacherskie kasyno kasyna hazard ruletka nagie erotyka erotyczne seksie tabletki odchudzanie
chwilowki chwilowka pozyczki pozyczka reklama reklamy podrobki,

kazino stavki stavka bukmeker bukmekerskaya ruletki avtomaty igrovye loterei prostitutki intim golye eroticheskie
tabletok pohudenie kredit zaim zaimy mikrozaim nakrutka vzlom,

bahis bahisler iddia kumar kumarhane rulet canlibahis bedava ciplak escortlar porna zayiflama haplari reklamlar
taruhan judi togel slotgacor situsjudi gacor bandar bokep pinjaman pinjol obatkuat
"""

WANTED = """
news daily weekly times post herald tribune gazette journal chronicle press magazine report reporter world local city
town village county state national regional north south east west coast valley river lake mountain island ocean beach
weather forecast climate storm map maps travel guide guides hotel hotels flights trains bus rail airport tour tours
library libraries school schools high college university academy campus student students teacher teachers education
learning course courses lesson lessons training research science sciences physics chemistry biology math history
archive archives museum museums art arts gallery music band orchestra choir concert theatre theater film films movie
movies cinema festival book books reader reading writer writers poetry novel stories story review reviews culture
language english dictionary encyclopedia wiki reference facts question questions answers help support forum forums
community club clubs society association foundation charity church parish council government parliament court law legal
lawyer police fire department public office service services company business industry trade market markets shop store
online web site home page blog blogs my our the about contact profile team staff jobs job career careers
health care hospital clinic doctor doctors dental nurse medical medicine patient wellness fitness yoga child children
kids family families parents baby women men people youth senior life living style fashion beauty wedding
food kitchen cooking recipe recipes bakery restaurant cafe coffee tea wine beer organic farm farms farmer dairy garden
gardens plants flowers trees forest nature animals birds bird dog dogs cat cats horse fish fishing hunting
sport sports football soccer baseball basketball tennis golf hockey cricket rugby running cycling swimming chess racing
race track field league player players game games video videos photo photos photography camera radio television
software developer developers code python java linux open source data database cloud network security computer
computers mobile phone app apps design designer digital media studio graphics technology tech engineering electronics
energy solar power water environment recycling car cars auto motor bike repair parts tools hardware house houses
property estate real building construction architecture furniture bank banking insurance tax finance money credit
union savings investment free best new old good great big little green blue red white black first top fast easy
cheap deals watch watches star space link links click
prize prizes winner winners win lucky lottery loan loans bitcoin crypto traffic followers likes adult adults sexual fake
pyramid pharmacy steroids botnet malware phishing ransomware tracker trackers tracking pixel pixels slot stakes,

nachrichten zeitung tageblatt wetter reise reisen urlaub schule schulen hochschule universitaet bibliothek buecherei
buch buecher museum kunst musik verein vereine gemeinde stadt stadtwerke rathaus kirche feuerwehr krankenhaus arzt
praxis apotheke gesundheit garten kochen rezepte rezept essen kinder familie haus wohnen handwerk werkstatt technik
wissen wissenschaft forschung geschichte sprache spiele fussball turnverein wandern fahrrad auto bahn verkehr,

actualites nouvelles journal meteo voyage voyages tourisme ecole ecoles lycee universite bibliotheque livre livres
musee musique mairie ville commune eglise hopital medecin sante jardin cuisine recettes recette enfants famille maison
bricolage sciences recherche histoire langue jeux foot randonnee velo voiture emploi association,

noticias diario periodico tiempo viajes viaje turismo escuela colegio universidad biblioteca libro libros museo musica
ayuntamiento ciudad pueblo iglesia hospital medico salud jardin cocina recetas receta ninos familia casa ciencia
investigacion historia idioma juegos futbol senderismo bicicleta coche empleo asociacion,

notizie giornale meteo viaggi turismo scuola scuole universita biblioteca libri museo musica comune citta chiesa
ospedale medico salute giardino cucina ricette bambini famiglia casa scienza ricerca storia lingua giochi calcio lavoro,

noticia jornal tempo viagens viagem escola escolas universidade livros museu prefeitura cidade igreja saude jardim
cozinha receitas criancas casa ciencia pesquisa historia lingua jogos futebol emprego,

nieuws krant weer reizen school scholen universiteit bibliotheek boeken muziek gemeente stad kerk ziekenhuis huisarts
gezondheid tuin koken recepten kinderen familie huis wetenschap onderzoek geschiedenis taal spelletjes voetbal fietsen,

wiadomosci gazeta pogoda podroze szkola szkoly uniwersytet biblioteka ksiazki muzeum muzyka gmina miasto kosciol szpital
lekarz zdrowie ogrod kuchnia przepisy dzieci rodzina dom nauka historia jezyk gry pilka praca,

novosti gazeta pogoda puteshestviya shkola universitet biblioteka knigi muzey muzyka gorod tserkov bolnitsa vrach
zdorovye sad kukhnya retsepty deti semya dom nauka istoriya yazyk igry futbol rabota,

haber haberler gazete hava seyahat okul universite kutuphane kitap muze muzik belediye sehir hastane doktor saglik bahce
mutfak tarifler cocuk aile bilim tarih dil oyun futbol berita cuaca wisata sekolah universitas perpustakaan buku resep
"""
